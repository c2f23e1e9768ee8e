-- The click text inside each record's envelope.
WITH r AS (SELECT "partition", "offset", TRY(decode(value)) AS txt FROM topic_records),
e AS (SELECT *, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS env FROM r),
p AS (SELECT *, json_type(env, '$.payload') AS pk FROM e)
SELECT "partition", "offset",
       CASE WHEN pk = 'VARCHAR' THEN env ->> '$.payload' WHEN pk = 'OBJECT' THEN (env -> '$.payload')::VARCHAR END AS payload
FROM p
