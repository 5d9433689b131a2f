-- Accounts whose last completed order is more than 90 days before 2024-11-30.
WITH a AS (
    SELECT customer_id, CAST(MAX(order_date) AS DATE) AS last_day, COUNT(*) AS n,
           SUM(COALESCE(total_amount, 0)) AS rev
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL AND order_date < TIMESTAMP '2024-12-01'
    GROUP BY 1
)
SELECT c.id AS customer_id, c.name, c.email, a.last_day AS last_order_date,
       CAST(date_diff('day', a.last_day, DATE '2024-11-30') AS INTEGER) AS days_idle,
       CAST(a.n AS BIGINT) AS completed_orders, CAST(a.rev AS DECIMAL(20,2)) AS lifetime_revenue
FROM a JOIN shop_customers c ON c.id = a.customer_id
WHERE date_diff('day', a.last_day, DATE '2024-11-30') > 90
