-- Orders with no customer or an unknown customer.
SELECT id, customer_id, order_date, status, total_amount,
       CASE WHEN customer_id IS NULL THEN 'guest' ELSE 'unknown_customer' END AS reason
FROM shop_orders o
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
