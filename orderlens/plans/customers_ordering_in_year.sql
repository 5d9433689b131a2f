-- Accounts with a completed order in 2024.
SELECT id, email, name, country, created_at
FROM shop_customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o
              WHERE o.customer_id = c.id AND o.status = 'completed'
                AND o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2025-01-01')
