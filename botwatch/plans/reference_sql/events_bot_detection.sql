-- Window rule over the adapted events, one row per kept events row.
WITH c AS (SELECT lpad(event_id::VARCHAR, 12, '0') AS event_id, event_type AS type,
         '10.0.' || (user_id // 256) || '.' || (user_id % 256) AS ip,
         'https://example.com/' || event_type AS url,
         1581432240 + (user_id % 30) * 60 + (epoch_us(ts) // 1000000 - 1704067200) // 57600 AS event_time
  FROM events),
v AS (SELECT * FROM c WHERE ip IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
b AS (SELECT ip, s + k AS t, max(n) AS peak FROM w, range(10) r(k) GROUP BY ip, s + k)
SELECT v.event_id, v.ip, v.event_time, v.type, v.url, b.peak >= 20 AS is_bot
FROM v JOIN b ON v.ip = b.ip AND v.event_time = b.t
