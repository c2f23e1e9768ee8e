-- Active cached addresses at the end of every minute, by brute force over minutes and addresses.
WITH b AS (SELECT date_trunc('minute', min(written_at)) AS lo, date_trunc('minute', max(written_at)) AS hi FROM cache_writes),
m AS (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MINUTE)) AS minute_start FROM b),
r AS (
  SELECT m.minute_start, c.ip, max(c.last_bot_activity) AS l
  FROM m JOIN cache_writes c ON c.written_at < m.minute_start + INTERVAL 1 MINUTE
  GROUP BY m.minute_start, c.ip)
SELECT m.minute_start,
       count(r.ip) FILTER (WHERE r.l + INTERVAL 10 MINUTE > m.minute_start + INTERVAL 1 MINUTE) AS active_ips
FROM m LEFT JOIN r USING (minute_start) GROUP BY m.minute_start
