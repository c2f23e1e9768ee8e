-- Bot rows younger than the ten-minute TTL at the latest event time.
SELECT batch_id, ip, event_time, event_id FROM store_writes
WHERE is_bot AND event_time + 600 > (SELECT max(event_time) FROM store_writes)
