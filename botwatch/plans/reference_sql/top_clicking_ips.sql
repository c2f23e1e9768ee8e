-- The twenty addresses with the most valid rows, with their share of all valid rows.
WITH v AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
c AS (SELECT ip, count(*) AS clicks FROM v GROUP BY ip),
t AS (SELECT count(*) AS total FROM v)
SELECT (row_number() OVER (ORDER BY clicks DESC, ip ASC))::INTEGER AS rank, ip, clicks, clicks / total AS share
FROM c, t ORDER BY clicks DESC, ip ASC LIMIT 20
