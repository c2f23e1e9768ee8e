-- Distinct clicks per (window rule, session rule) verdict pair.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
a AS (
  SELECT *, coalesce(event_time - lag(event_time, 19) OVER (PARTITION BY ip ORDER BY event_time, event_id) <= 10, false) AS act
  FROM v),
st AS (
  SELECT *, CASE WHEN act AND NOT coalesce(lag(act) OVER (PARTITION BY ip ORDER BY event_time, event_id), false)
                 THEN 1 ELSE 0 END AS start
  FROM a),
ses AS (
  SELECT *, sum(start) OVER (PARTITION BY ip ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session
  FROM st),
l AS (SELECT *, max(CASE WHEN act THEN event_time END) OVER (PARTITION BY ip, session) AS lba FROM ses),
lab AS (SELECT *, coalesce(event_time - lba <= 5, false) AS is_bot FROM l),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
wl AS (
  SELECT v.event_id, bool_or(w.n >= 20) AS windowed
  FROM v JOIN w ON v.ip = w.ip AND w.s BETWEEN v.event_time - 9 AND v.event_time GROUP BY v.event_id),
sl AS (SELECT DISTINCT event_id, is_bot AS session FROM lab)
SELECT windowed, session, count(*) AS clicks FROM wl JOIN sl USING (event_id) GROUP BY windowed, session
