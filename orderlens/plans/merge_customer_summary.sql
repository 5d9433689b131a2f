-- Per-customer summary of completed orders over the order table with the feed applied.
WITH latest AS (
    SELECT order_id AS id, customer_id, order_date, status, total_amount FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM order_feed) WHERE rn = 1
), merged AS (
    SELECT id, customer_id, order_date, status, total_amount FROM shop_orders
    WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL SELECT * FROM latest
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       MAX(order_date) AS last_order_date
FROM merged WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY 1
