-- The merged store with the key's latest batch id.
SELECT ip, event_time, event_id,
       arg_max_null(type, batch_id) AS type, arg_max_null(url, batch_id) AS url, bool_or(is_bot) AS is_bot,
       max(batch_id) AS last_batch_id
FROM store_writes GROUP BY ip, event_time, event_id
