-- One ban per bot session: first active click to last active click plus 5 seconds.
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
lab AS (SELECT *, coalesce(event_time - lba <= 5, false) AS is_bot FROM l)
SELECT ip AS bot_ip, to_timestamp(min(event_time)) AS banned_since, to_timestamp(max(event_time) + 5) AS banned_due
FROM lab WHERE act GROUP BY ip, session
