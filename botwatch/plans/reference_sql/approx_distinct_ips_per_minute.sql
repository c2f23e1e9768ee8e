-- Per event-time minute: distinct addresses and distinct bot addresses (exact counts).
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
labels AS (
  SELECT v.event_id, bool_or(w.n >= 20) AS is_bot
  FROM v JOIN w ON v.ip = w.ip AND w.s BETWEEN v.event_time - 9 AND v.event_time
  GROUP BY v.event_id),
d AS (SELECT DISTINCT v.event_id, v.type, v.ip, v.url, v.event_time, labels.is_bot FROM v JOIN labels USING (event_id))
SELECT (floor(event_time / 60) * 60)::BIGINT AS minute_start, count(DISTINCT ip)::DOUBLE AS ips_estimate,
       count(DISTINCT ip) FILTER (WHERE is_bot)::DOUBLE AS bot_ips_estimate
FROM d GROUP BY 1
