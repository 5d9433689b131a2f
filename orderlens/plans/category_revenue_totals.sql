-- All-time completed line revenue, units and distinct products per stored category.
SELECT p.category, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS units, CAST(COUNT(DISTINCT i.product_id) AS BIGINT) AS products
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE o.status = 'completed'
GROUP BY 1
