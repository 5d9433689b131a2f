-- Completed orders, revenue and distinct buyers per calendar month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_customers
FROM shop_orders
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY 1
