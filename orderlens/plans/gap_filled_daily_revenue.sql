-- Completed orders and revenue for every day from 2023-01-01 to 2024-11-30.
WITH spine AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-11-30', INTERVAL 1 DAY) t(d)
), daily AS (
    SELECT CAST(order_date AS DATE) AS day, COUNT(*) AS n, SUM(COALESCE(total_amount, 0)) AS rev
    FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY 1
)
SELECT s.day, CAST(COALESCE(d.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(d.rev, 0) AS DECIMAL(20,2)) AS total_revenue
FROM spine s LEFT JOIN daily d USING (day)
