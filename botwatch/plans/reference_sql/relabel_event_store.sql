-- Stored clicks whose latest verdict differs from the window rule over all stored clicks.
WITH k AS (
  SELECT ip, event_time, event_id, max(struct_pack(b := batch_id, v := is_bot)).v AS was_bot
  FROM store_writes WHERE event_time BETWEEN -62135596800 AND 253402300799 GROUP BY ip, event_time, event_id),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM k, range(10) r(k) GROUP BY ip, event_time - k),
b AS (SELECT DISTINCT ip, s + k AS event_time FROM w, range(10) r(k) WHERE n >= 20),
l AS (SELECT k.*, b.ip IS NOT NULL AS is_bot FROM k LEFT JOIN b USING (ip, event_time))
SELECT ip, event_time, event_id, was_bot, is_bot FROM l WHERE was_bot <> is_bot
