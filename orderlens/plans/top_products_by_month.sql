-- Top ten products by completed line revenue in each month, ties kept.
WITH m AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, i.product_id,
           SUM(i.quantity * i.unit_price) AS revenue, SUM(i.quantity) AS units
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE i.product_id IS NOT NULL AND o.status = 'completed' AND o.order_date IS NOT NULL
    GROUP BY 1, 2
), r AS (SELECT *, RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS rk FROM m)
SELECT month, product_id, CAST(revenue AS DECIMAL(31,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 10
