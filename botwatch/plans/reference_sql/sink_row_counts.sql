-- Per batch: distinct keys, keys with a true write, addresses with a true write.
WITH k AS (SELECT batch_id, ip, event_time, event_id, bool_or(is_bot) AS bot FROM store_writes GROUP BY 1, 2, 3, 4)
SELECT batch_id, count(*) AS store_rows, count(*) FILTER (WHERE bot) AS bot_rows,
       count(DISTINCT ip) FILTER (WHERE bot) AS cache_ips
FROM k GROUP BY batch_id
