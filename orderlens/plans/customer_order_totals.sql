-- Completed orders, revenue and mean amount per customer id.
WITH a AS (
    SELECT customer_id, COUNT(*) AS n, SUM(COALESCE(total_amount, 0)) AS rev,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS amt_c, COUNT(total_amount) AS amt_n
    FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL
    GROUP BY 1
)
SELECT customer_id, CAST(n AS BIGINT) AS orders, CAST(rev AS DECIMAL(20,2)) AS revenue,
       CASE WHEN amt_n = 0 THEN NULL
            ELSE CAST(sign(amt_c) * ((2 * abs(amt_c) + amt_n) // (2 * amt_n)) AS DOUBLE) / 100
       END AS avg_amount
FROM a
