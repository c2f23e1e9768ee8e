-- Cached bots at the latest write when each write wins and restarts the ten-minute expiry.
WITH t AS (SELECT max(written_at) AS as_of FROM cache_writes),
l AS (
  SELECT ip, arg_max(last_bot_activity, (written_at, last_bot_activity)) AS last_bot_activity,
         max(written_at) AS written_at
  FROM cache_writes, t WHERE written_at <= t.as_of GROUP BY ip)
SELECT l.ip, l.last_bot_activity, l.written_at FROM l, t WHERE l.written_at + INTERVAL 10 MINUTE > t.as_of
