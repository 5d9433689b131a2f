-- One row per distinct feed event.
SELECT DISTINCT ON (event_id) event_id, op, order_id, customer_id, order_date, status, total_amount,
       event_time, ingested_at
FROM order_feed
