-- The events table as clicks: sixteen hours become one second, users become staggered addresses.
SELECT lpad(event_id::VARCHAR, 12, '0') AS event_id, event_type AS type,
         '10.0.' || (user_id // 256) || '.' || (user_id % 256) AS ip,
         'https://example.com/' || event_type AS url,
         1581432240 + (user_id % 30) * 60 + (epoch_us(ts) // 1000000 - 1704067200) // 57600 AS event_time
  FROM events
