-- Per sending client, how late its clicks reach the topic.
WITH r AS (SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM topic_records),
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
  SELECT client_id, floor(epoch_us("timestamp") / 1000000)::BIGINT - event_time AS lag
  FROM v LEFT JOIN (SELECT DISTINCT * FROM topic_producers) USING (topic, "partition", "offset"))
SELECT client_id, count(*) AS clicks, count(*) FILTER (WHERE lag > 600) AS late, count(*) FILTER (WHERE lag < 0) AS ahead,
       quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag
FROM l GROUP BY client_id
