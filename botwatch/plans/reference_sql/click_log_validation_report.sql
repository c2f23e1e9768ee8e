-- Per landed log file: distinct lines, valid and invalid lines, repeated rows, CRLF lines.
WITH l AS (
  SELECT log_file, line_no, any_value(line) AS line, count(*) AS n FROM click_log_lines GROUP BY log_file, line_no),
cl AS (SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', '') AS txt FROM l),
o AS (SELECT *, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS obj FROM cl),
f AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN obj ->> '$.type' END AS type,
    CASE WHEN json_type(obj, '$.ip') = 'VARCHAR' THEN obj ->> '$.ip' END AS ip,
    CASE WHEN json_type(obj, '$.url') = 'VARCHAR' THEN obj ->> '$.url' END AS url,
    CASE WHEN json_type(obj, '$.event_time') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(obj ->> '$.event_time' AS BIGINT) END AS event_time
  FROM o),
g AS (SELECT *, coalesce(ip IS NOT NULL AND event_time BETWEEN -62135596800 AND 253402300799, false) AS ok FROM f)
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid_lines,
       count(*) FILTER (WHERE NOT ok) AS invalid_lines, sum(n - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines
FROM g GROUP BY log_file
