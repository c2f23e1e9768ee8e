-- Burst-session rule over the adapted events, one row per kept events row.
WITH c AS (SELECT lpad(event_id::VARCHAR, 12, '0') AS event_id, event_type AS type,
         '10.0.' || (user_id // 256) || '.' || (user_id % 256) AS ip,
         'https://example.com/' || event_type AS url,
         1581432240 + (user_id % 30) * 60 + (epoch_us(ts) // 1000000 - 1704067200) // 57600 AS event_time
  FROM events),
v AS (SELECT * FROM c WHERE ip IS NOT NULL AND event_time IS NOT NULL),
a AS (
  SELECT *, coalesce(event_time - lag(event_time, 19) OVER (PARTITION BY ip ORDER BY event_time, event_id) <= 10, false) AS act
  FROM v),
st AS (
  SELECT *, CASE WHEN act AND NOT coalesce(lag(act) OVER (PARTITION BY ip ORDER BY event_time, event_id), false)
                 THEN 1 ELSE 0 END AS start
  FROM a),
ses AS (
  SELECT *, sum(start) OVER (PARTITION BY ip ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM st),
l AS (SELECT *, max(CASE WHEN act THEN event_time END) OVER (PARTITION BY ip, session) AS lba FROM ses)
SELECT event_id, ip, event_time, coalesce(event_time - lba <= 5, false) AS is_bot FROM l
