-- Order lines whose order or product is missing or unknown, one row per reason.
SELECT id, 'missing_order' AS reason, order_id, product_id FROM shop_order_items WHERE order_id IS NULL
UNION ALL
SELECT id, 'unknown_order', order_id, product_id FROM shop_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id)
UNION ALL
SELECT id, 'missing_product', order_id, product_id FROM shop_order_items WHERE product_id IS NULL
UNION ALL
SELECT id, 'unknown_product', order_id, product_id FROM shop_order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id)
