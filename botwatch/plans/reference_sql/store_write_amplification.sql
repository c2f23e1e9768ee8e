-- Per store batch: distinct keys written, keys written for the first time, keys rewritten.
WITH k AS (SELECT DISTINCT batch_id, ip, event_time, event_id FROM store_writes),
f AS (SELECT ip, event_time, event_id, min(batch_id) AS first_batch FROM k GROUP BY 1, 2, 3)
SELECT k.batch_id, count(*) AS keys, count(*) FILTER (WHERE k.batch_id = f.first_batch) AS new_keys,
       count(*) FILTER (WHERE k.batch_id > f.first_batch) AS rewritten_keys
FROM k JOIN f USING (ip, event_time, event_id) GROUP BY k.batch_id
