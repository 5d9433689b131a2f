-- Completed orders and revenue per customer over the current row of every order in the feed.
WITH latest AS (
    SELECT customer_id, status, total_amount FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM order_feed) WHERE rn = 1
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS completed_orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM latest WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY 1
