-- Keys whose latest batch says false although an earlier batch said true.
WITH per_batch AS (
  SELECT ip, event_time, event_id, batch_id, bool_or(is_bot) AS verdict FROM store_writes GROUP BY 1, 2, 3, 4),
k AS (
  SELECT ip, event_time, event_id, max(batch_id) AS last_batch,
         min(batch_id) FILTER (WHERE verdict) AS first_true_batch, arg_max(verdict, batch_id) AS last_verdict
  FROM per_batch GROUP BY 1, 2, 3)
SELECT ip, event_time, event_id, first_true_batch, last_batch
FROM k WHERE NOT last_verdict AND first_true_batch < last_batch
