-- Topic clicks that the event store lacks, counted by content, with the window rule's label.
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
ingested AS (SELECT ip, event_time, type, url, count(*) AS n FROM v GROUP BY ALL),
stored AS (SELECT ip, event_time, type, url, count(DISTINCT event_id) AS n FROM store_writes GROUP BY ALL),
lost AS (
  SELECT i.*, i.n - coalesce(s.n, 0) AS missing
  FROM ingested i LEFT JOIN stored s
    ON i.ip = s.ip AND i.event_time = s.event_time AND i.type IS NOT DISTINCT FROM s.type AND i.url IS NOT DISTINCT FROM s.url),
w AS (SELECT ip, event_time - k AS s, count(*) AS n FROM v, range(10) r(k) GROUP BY ip, event_time - k),
b AS (SELECT DISTINCT ip, s + k AS event_time FROM w, range(10) r(k) WHERE n >= 20)
SELECT ip, event_time, type, url, missing, (ip, event_time) IN (SELECT (ip, event_time) FROM b) AS is_bot
FROM lost WHERE missing > 0
