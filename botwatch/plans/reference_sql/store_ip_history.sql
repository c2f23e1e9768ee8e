-- Merged stored clicks of the busiest address over the whole time range.
SELECT event_time, event_id, arg_max_null(type, batch_id) AS type, arg_max_null(url, batch_id) AS url,
       bool_or(is_bot) AS is_bot
FROM store_writes WHERE ip = '203.0.113.77' GROUP BY event_time, event_id
