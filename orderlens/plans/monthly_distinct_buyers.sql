-- Distinct buyers and completed orders per calendar month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM shop_orders
WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1
