-- Event time as a UTC timestamp, null when out of range.
SELECT event_id, event_time,
       CASE WHEN event_time BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(event_time) END AS datetime
FROM click_events
