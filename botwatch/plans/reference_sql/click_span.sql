-- Seconds since the click 19 places earlier in the address's (event_time, event_id) order.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799)
SELECT event_id, ip, event_time,
       event_time - lag(event_time, 19) OVER (PARTITION BY ip ORDER BY event_time, event_id) AS diff_in_seconds
FROM v
