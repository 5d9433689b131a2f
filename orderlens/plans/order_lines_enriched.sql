-- Completed order lines with their order header and product.
SELECT i.id, i.order_id, o.customer_id, o.order_date, i.product_id, p.name AS product_name,
       p.category, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS line_revenue
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE o.status = 'completed'
