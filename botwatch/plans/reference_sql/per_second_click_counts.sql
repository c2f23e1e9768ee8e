-- Clicks per address per second.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799)
SELECT ip, event_time, count(*) AS clicks FROM v GROUP BY ip, event_time
