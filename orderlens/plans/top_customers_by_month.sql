-- Top ten customers by completed revenue in each month, ties kept.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id,
           SUM(COALESCE(total_amount, 0)) AS revenue, COUNT(*) AS orders
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2
), r AS (SELECT *, RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS rk FROM m)
SELECT month, customer_id, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 10
