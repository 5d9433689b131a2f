-- Completed line revenue, units and distinct orders per month and stored category.
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS units, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE o.status = 'completed' AND o.order_date IS NOT NULL
GROUP BY 1, 2
