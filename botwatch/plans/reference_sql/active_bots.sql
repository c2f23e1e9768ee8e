-- Cached bots at the latest write, expired ten minutes after their latest bot activity.
WITH t AS (SELECT max(written_at) AS as_of FROM cache_writes)
SELECT ip, max(last_bot_activity) AS last_bot_activity
FROM cache_writes, t WHERE written_at <= t.as_of GROUP BY ip, t.as_of
HAVING max(last_bot_activity) + INTERVAL 10 MINUTE > t.as_of
