-- The store after upserting window-rule labels of the click table as one more batch.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
labels AS (
  SELECT v.event_id, bool_or(w.n >= 20) AS is_bot
  FROM v JOIN w ON v.ip = w.ip AND w.s BETWEEN v.event_time - 9 AND v.event_time GROUP BY v.event_id),
new AS (
  SELECT DISTINCT (SELECT coalesce(max(batch_id), -2) + 1 FROM store_writes) AS batch_id,
         v.ip, v.event_time, v.event_id, v.type, v.url, labels.is_bot
  FROM v JOIN labels USING (event_id)),
allw AS (SELECT batch_id, ip, event_time, event_id, type, url, is_bot FROM store_writes UNION ALL SELECT * FROM new)
SELECT ip, event_time, event_id, arg_max_null(type, batch_id) AS type, arg_max_null(url, batch_id) AS url,
       bool_or(is_bot) AS is_bot
FROM allw GROUP BY ip, event_time, event_id
