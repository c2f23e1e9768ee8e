-- Topic records ingested against distinct keys stored.
WITH t AS (SELECT "partition", count(*) AS n, max("offset") - min("offset") + 1 AS span FROM topic_records GROUP BY 1),
s AS (SELECT count(*) AS stored FROM (SELECT DISTINCT ip, event_time, event_id FROM store_writes))
SELECT sum(n)::BIGINT AS ingested, sum(span)::BIGINT AS offset_total, s.stored, sum(n)::BIGINT - s.stored AS missing
FROM t, s GROUP BY s.stored
