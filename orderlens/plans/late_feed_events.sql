-- Distinct feed events that arrived more than a day after they happened.
SELECT DISTINCT event_id, order_id, event_time, ingested_at,
       CAST(floor(epoch_us(ingested_at) / 1000000.0 - epoch_us(event_time) / 1000000.0) AS BIGINT)
           AS delay_seconds
FROM order_feed
WHERE ingested_at > event_time + INTERVAL 24 HOUR
