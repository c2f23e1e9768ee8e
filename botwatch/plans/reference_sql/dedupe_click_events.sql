-- One row per click id.
SELECT DISTINCT event_id, type, ip, url, event_time, datetime FROM click_events
