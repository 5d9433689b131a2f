-- Violation count per declared rule of the store tables.
SELECT 'customers_email_null' AS rule, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS violations FROM shop_customers
UNION ALL SELECT 'customers_email_duplicate', CAST(COALESCE(SUM(n), 0) AS BIGINT)
    FROM (SELECT email, COUNT(*) AS n FROM shop_customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'customers_name_null', COUNT(*) FILTER (WHERE name IS NULL) FROM shop_customers
UNION ALL SELECT 'customers_email_too_long', COUNT(*) FILTER (WHERE length(email) > 255) FROM shop_customers
UNION ALL SELECT 'customers_name_too_long', COUNT(*) FILTER (WHERE length(name) > 255) FROM shop_customers
UNION ALL SELECT 'customers_country_too_long', COUNT(*) FILTER (WHERE length(country) > 100) FROM shop_customers
UNION ALL SELECT 'products_name_null', COUNT(*) FILTER (WHERE name IS NULL) FROM shop_products
UNION ALL SELECT 'products_price_null', COUNT(*) FILTER (WHERE price IS NULL) FROM shop_products
UNION ALL SELECT 'products_category_too_long', COUNT(*) FILTER (WHERE length(category) > 100) FROM shop_products
UNION ALL SELECT 'products_stock_negative', COUNT(*) FILTER (WHERE stock_quantity < 0) FROM shop_products
UNION ALL SELECT 'orders_status_invalid',
    COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'cancelled')) FROM shop_orders
UNION ALL SELECT 'orders_status_null', COUNT(*) FILTER (WHERE status IS NULL) FROM shop_orders
UNION ALL SELECT 'orders_customer_unknown', COUNT(*) FROM shop_orders o
    WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
UNION ALL SELECT 'items_order_unknown', COUNT(*) FROM shop_order_items i
    WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id)
UNION ALL SELECT 'items_product_unknown', COUNT(*) FROM shop_order_items i
    WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id)
UNION ALL SELECT 'items_order_null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM shop_order_items
UNION ALL SELECT 'items_product_null', COUNT(*) FILTER (WHERE product_id IS NULL) FROM shop_order_items
UNION ALL SELECT 'items_quantity_not_positive', COUNT(*) FILTER (WHERE quantity <= 0) FROM shop_order_items
