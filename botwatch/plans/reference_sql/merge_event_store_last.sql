-- The keyed store as overwrites leave it: the latest batch's verdict, true when that batch disagrees with itself.
WITH last AS (SELECT ip, event_time, event_id, max(batch_id) AS batch_id FROM store_writes GROUP BY 1, 2, 3)
SELECT w.ip, w.event_time, w.event_id, any_value(w.type) AS type, any_value(w.url) AS url,
       bool_or(w.is_bot) AS is_bot, last.batch_id
FROM store_writes w JOIN last USING (ip, event_time, event_id)
WHERE w.batch_id = last.batch_id
GROUP BY w.ip, w.event_time, w.event_id, last.batch_id
