-- Per bot session: ban interval, seconds of burst activity, clicks and bot clicks.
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
d AS (SELECT DISTINCT event_id, ip, event_time, session, act, is_bot FROM lab)
SELECT ip AS bot_ip, session, to_timestamp(min(event_time) FILTER (WHERE act)) AS banned_since,
       to_timestamp(max(event_time) FILTER (WHERE act) + 5) AS banned_due,
       max(event_time) FILTER (WHERE act) - min(event_time) FILTER (WHERE act) AS active_seconds,
       count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks
FROM (SELECT event_id, ip, event_time, session, bool_or(act) AS act, bool_or(is_bot) AS is_bot FROM d
      GROUP BY event_id, ip, event_time, session) x
WHERE session > 0 GROUP BY ip, session HAVING count(*) FILTER (WHERE act) > 0
