-- Every account with its completed order count and revenue.
WITH a AS (
    SELECT customer_id, COUNT(*) AS n, SUM(COALESCE(total_amount, 0)) AS rev
    FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY 1
)
SELECT c.id AS customer_id, c.name, c.email, c.country,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS completed_orders,
       CAST(COALESCE(a.rev, 0) AS DECIMAL(20,2)) AS revenue
FROM shop_customers c LEFT JOIN a ON a.customer_id = c.id
