-- Completed revenue, orders and average order value per Monday-start week.
WITH w AS (
    SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, COUNT(*) AS n,
           SUM(COALESCE(total_amount, 0)) AS rev
    FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY 1
), c AS (SELECT *, CAST(rev * 100 AS HUGEINT) AS rev_c FROM w)
SELECT week_start, CAST(n AS BIGINT) AS total_orders, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + n) // (2 * n)) AS DOUBLE) / 100 AS average_order_value
FROM c
