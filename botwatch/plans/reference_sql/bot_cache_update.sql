-- Cache entries of one write: each bot address with its latest fresh bot click.
SELECT ip, to_timestamp(max(event_time)) AS last_bot_activity FROM store_writes
WHERE is_bot AND event_time + 600 > (SELECT max(event_time) FROM store_writes)
GROUP BY ip
