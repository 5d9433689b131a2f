-- Completed orders of 2024-11-29, any time of day.
SELECT id, customer_id, order_date, total_amount
FROM shop_orders
WHERE status = 'completed' AND CAST(order_date AS DATE) = DATE '2024-11-29'
