-- Clicks per address in every 10-second window sliding by one second.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799)
SELECT ip, event_time - k AS window_start, event_time - k + 10 AS window_end, count(*) AS request_num
FROM v, range(10) r(k) GROUP BY ip, event_time - k
