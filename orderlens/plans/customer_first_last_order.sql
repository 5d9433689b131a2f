-- First and last completed order per customer and the days between their dates.
SELECT customer_id, MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       CAST(date_diff('day', CAST(MIN(order_date) AS DATE), CAST(MAX(order_date) AS DATE)) AS INTEGER)
           AS lifetime_days
FROM shop_orders
WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1
