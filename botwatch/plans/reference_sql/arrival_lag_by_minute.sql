-- Per broker minute: records, valid clicks, late clicks and clicks from the future.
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
d AS (
  SELECT *,
    CASE WHEN event_time BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(event_time) END AS datetime,
    lower(md5(concat_ws(chr(1), coalesce(topic, chr(0)), coalesce("partition"::VARCHAR, chr(0)),
                        coalesce("offset"::VARCHAR, chr(0))))) AS h
  FROM f),
ids AS (
  SELECT *, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
            || substr(h, 21, 12) AS event_id
  FROM d),
a AS (
  SELECT *, floor(epoch_us("timestamp") / 1000000)::BIGINT AS arrival,
         ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799 AS ok
  FROM ids)
SELECT (floor(arrival / 60) * 60)::BIGINT AS minute_start, count(*) AS records, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE ok AND arrival - event_time > 600) AS late,
       count(*) FILTER (WHERE ok AND arrival - event_time < 0) AS ahead
FROM a GROUP BY 1
