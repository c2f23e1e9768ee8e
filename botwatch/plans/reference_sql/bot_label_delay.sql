-- Bot clicks of the topic with the time at which some window holding them had its 20th arrival.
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
w AS (
  SELECT ip, event_time - k AS s, "timestamp" AS known,
         row_number() OVER (PARTITION BY ip, event_time - k ORDER BY "timestamp") AS place
  FROM v, range(10) r(k)),
k AS (SELECT ip, s, known FROM w WHERE place = 20)
SELECT v."partition", v."offset", v.ip, v.event_time, v."timestamp" AS arrived_at,
       greatest(v."timestamp", min(k.known)) AS recognisable_at
FROM v JOIN k ON v.ip = k.ip AND k.s BETWEEN v.event_time - 9 AND v.event_time
GROUP BY v."partition", v."offset", v.ip, v.event_time, v."timestamp"
