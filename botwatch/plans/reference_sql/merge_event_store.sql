-- The keyed store from its write log: bot when any write said so; type and url from the latest batch.
SELECT ip, event_time, event_id,
       arg_max_null(type, batch_id) AS type, arg_max_null(url, batch_id) AS url, bool_or(is_bot) AS is_bot
FROM store_writes GROUP BY ip, event_time, event_id
