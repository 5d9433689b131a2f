-- Equal-count spend quintile of every buying customer id.
WITH s AS (
    SELECT customer_id, SUM(COALESCE(total_amount, 0)) AS spend
    FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY 1
)
SELECT customer_id, CAST(spend AS DECIMAL(20,2)) AS spend,
       CAST(NTILE(5) OVER (ORDER BY spend, customer_id) AS INTEGER) AS quintile
FROM s
