-- Completed orders and revenue per month, split into customers' first orders and repeat orders.
WITH v AS (
    SELECT id, customer_id, order_date, COALESCE(total_amount, 0) AS amount,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, id) = 1 AS is_first
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           SUM(CASE WHEN is_first THEN 1 ELSE 0 END) AS new_orders,
           SUM(CASE WHEN is_first THEN amount ELSE 0 END) AS new_rev,
           SUM(CASE WHEN is_first THEN 0 ELSE 1 END) AS ret_orders,
           SUM(CASE WHEN is_first THEN 0 ELSE amount END) AS ret_rev
    FROM v GROUP BY 1
), c AS (
    SELECT *, CAST(ret_rev * 100 AS HUGEINT) AS ret_c, CAST((new_rev + ret_rev) * 100 AS HUGEINT) AS tot_c
    FROM m
)
SELECT month, CAST(new_orders AS BIGINT) AS new_orders, CAST(new_rev AS DECIMAL(20,2)) AS new_revenue,
       CAST(ret_orders AS BIGINT) AS returning_orders, CAST(ret_rev AS DECIMAL(20,2)) AS returning_revenue,
       CASE WHEN tot_c = 0 THEN NULL
            ELSE CAST(sign(ret_c) * sign(tot_c) * ((2 * abs(ret_c) * 10000 + abs(tot_c)) // (2 * abs(tot_c)))
                      AS DOUBLE) / 100 END AS returning_revenue_pct
FROM c
