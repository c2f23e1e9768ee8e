-- Burst-session rule over the valid clicks of the topic, click by click.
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
a AS (
  SELECT *, coalesce(event_time - lag(event_time, 19) OVER o <= 10, false) AS active
  FROM v WINDOW o AS (PARTITION BY ip ORDER BY event_time, "partition", "offset")),
b AS (
  SELECT *, (active AND NOT coalesce(lag(active) OVER o, false))::INT AS start
  FROM a WINDOW o AS (PARTITION BY ip ORDER BY event_time, "partition", "offset")),
s AS (SELECT *, sum(start) OVER (PARTITION BY ip ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM b),
l AS (SELECT *, max(CASE WHEN active THEN event_time END) OVER (PARTITION BY ip, session) AS latest FROM s)
SELECT "partition", "offset", ip, event_time, coalesce(event_time - latest <= 5, false) AS is_bot FROM l
