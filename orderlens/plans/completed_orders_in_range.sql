-- Completed orders placed in the first half of 2024 (half-open range).
SELECT id, customer_id, order_date, status, total_amount
FROM shop_orders
WHERE status = 'completed'
  AND order_date >= TIMESTAMP '2024-01-01 00:00:00' AND order_date < TIMESTAMP '2024-07-01 00:00:00'
