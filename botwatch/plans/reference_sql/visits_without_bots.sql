-- Visits of each address, bot clicks removed; a gap of more than 30 minutes starts a new one.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
b AS (SELECT DISTINCT ip, s + k AS event_time FROM w, range(10) r(k) WHERE n >= 20),
p AS (SELECT DISTINCT event_id, v.ip, v.event_time, url FROM v ANTI JOIN b ON v.ip = b.ip AND v.event_time = b.event_time),
g AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time, event_id) > 1800, true) AS begins
  FROM p),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY ip ORDER BY event_time, event_id) AS visit FROM g)
SELECT ip, to_timestamp(min(event_time)) AS visit_start, to_timestamp(max(event_time)) AS visit_end, count(*) AS clicks,
       min(struct_pack(t := event_time, e := event_id, u := url)).u AS entry_url,
       max(struct_pack(t := event_time, e := event_id, u := url)).u AS exit_url
FROM n GROUP BY ip, visit
