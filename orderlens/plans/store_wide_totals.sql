-- One row of overall completed totals.
SELECT CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS buyers,
       MIN(order_date) AS first_order,
       MAX(order_date) AS last_order
FROM shop_orders
WHERE status = 'completed'
