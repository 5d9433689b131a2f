-- Accounts with more than five orders of any status since 2024-01-01.
WITH a AS (
    SELECT customer_id, COUNT(*) AS n, SUM(COALESCE(total_amount, 0)) AS rev
    FROM shop_orders WHERE order_date >= TIMESTAMP '2024-01-01' GROUP BY 1
)
SELECT c.id AS customer_id, c.name, c.email, CAST(a.n AS BIGINT) AS order_count,
       CAST(a.rev AS DECIMAL(20,2)) AS total_revenue
FROM a JOIN shop_customers c ON c.id = a.customer_id
WHERE a.n > 5
