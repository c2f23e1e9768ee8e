-- Bot clicks and addresses flagged by the window rule at each click threshold.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
pk AS (
  SELECT v.event_id, v.ip, max(w.n) AS peak
  FROM v JOIN w ON v.ip = w.ip AND w.s BETWEEN v.event_time - 9 AND v.event_time GROUP BY v.event_id, v.ip),
m AS (SELECT unnest([5, 10, 15, 20, 21, 25, 30, 35, 40, 45, 50]) AS min_clicks)
SELECT m.min_clicks::BIGINT AS min_clicks,
       count(DISTINCT CASE WHEN pk.peak >= m.min_clicks THEN pk.event_id END) AS bot_clicks,
       count(DISTINCT CASE WHEN pk.peak >= m.min_clicks THEN pk.ip END) AS bot_ips
FROM m, pk GROUP BY m.min_clicks
