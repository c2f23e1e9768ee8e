-- Per cache batch: entries and the delay from bot activity to the write, in seconds.
SELECT batch_id, count(*) AS entries,
       min((epoch_us(written_at) - epoch_us(last_bot_activity)) / 1000000) AS min_delay_seconds,
       avg((epoch_us(written_at) - epoch_us(last_bot_activity)) / 1000000) AS avg_delay_seconds,
       max((epoch_us(written_at) - epoch_us(last_bot_activity)) / 1000000) AS max_delay_seconds
FROM cache_writes GROUP BY batch_id
