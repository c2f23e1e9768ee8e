-- Each valid click with the latest bot activity that the cache's writes told of when it arrived.
WITH r AS (SELECT "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM topic_records),
e AS (SELECT *, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS env FROM r),
p AS (SELECT *, json_type(env, '$.payload') AS pk FROM e),
c AS (
  SELECT *, CASE WHEN pk = 'VARCHAR' THEN
                   CASE WHEN json_valid(env ->> '$.payload') THEN
                     CASE WHEN json_type(env ->> '$.payload') = 'OBJECT' THEN env ->> '$.payload' END END
                 WHEN pk = 'OBJECT' THEN (env -> '$.payload')::VARCHAR END AS click
  FROM p),
f AS (
  SELECT *,
    CASE WHEN json_type(click, '$.type') = 'VARCHAR' THEN click ->> '$.type' END AS type,
    CASE WHEN json_type(click, '$.ip') = 'VARCHAR' THEN click ->> '$.ip' END AS ip,
    CASE WHEN json_type(click, '$.url') = 'VARCHAR' THEN click ->> '$.url' END AS url,
    CASE WHEN json_type(click, '$.event_time') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(click ->> '$.event_time' AS BIGINT) END AS event_time
  FROM c),
v AS (SELECT * FROM f WHERE ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799),
l AS (
  SELECT v."partition", v."offset", v.ip, v.event_time, v."timestamp" AS x, max(c.last_bot_activity) AS known
  FROM v LEFT JOIN cache_writes c ON c.ip = v.ip AND c.written_at <= v."timestamp"
  GROUP BY v."partition", v."offset", v.ip, v.event_time, v."timestamp")
SELECT "partition", "offset", ip, event_time, coalesce(known + INTERVAL 10 MINUTE > x, false) AS blocked,
       CASE WHEN known + INTERVAL 10 MINUTE > x THEN known END AS last_bot_activity
FROM l
