-- Orders and revenue per day and stored status in November 2024.
SELECT CAST(order_date AS DATE) AS day, status, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM shop_orders
WHERE order_date >= TIMESTAMP '2024-11-01' AND order_date < TIMESTAMP '2024-12-01'
GROUP BY 1, 2
