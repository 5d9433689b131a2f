-- Every completed order with the customer's previous completed order and the gap in days.
WITH o AS (
    SELECT id, customer_id, order_date,
           LAG(id) OVER w AS prev_order_id, LAG(order_date) OVER w AS prev_order_date
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, id)
)
SELECT id, customer_id, order_date, prev_order_id, prev_order_date,
       CAST(date_diff('day', CAST(prev_order_date AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS gap_days
FROM o
