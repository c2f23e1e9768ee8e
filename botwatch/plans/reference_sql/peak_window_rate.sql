-- Per address: clicks, busiest window count and its smallest start.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
p AS (SELECT ip, max(n) AS peak FROM w GROUP BY ip),
ps AS (SELECT w.ip, min(w.s) AS start FROM w JOIN p ON w.ip = p.ip AND w.n = p.peak GROUP BY w.ip),
c AS (SELECT ip, count(*) AS clicks FROM v GROUP BY ip)
SELECT c.ip, c.clicks, p.peak AS peak_clicks, ps.start AS peak_window_start
FROM c JOIN p USING (ip) JOIN ps USING (ip)
