-- Per customer and month with a completed order: order count and whether the next month has one.
WITH cm AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS orders
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.customer_id, a.month, CAST(a.orders AS BIGINT) AS orders,
       EXISTS (SELECT 1 FROM cm b WHERE b.customer_id = a.customer_id
               AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)) AS ordered_next_month
FROM cm a
