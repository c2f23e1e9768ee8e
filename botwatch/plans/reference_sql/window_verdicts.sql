-- Every click paired with each window holding it.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k)
SELECT v.event_id, v.ip, v.event_time, w.s AS window_start, w.n AS request_num, w.n >= 20 AS is_bot
FROM v JOIN w ON v.ip = w.ip AND w.s BETWEEN v.event_time - 9 AND v.event_time
