-- Completed line revenue of each month of 2024 per product, one column per month.
SELECT i.product_id,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 1 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_01,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 2 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_02,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 3 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_03,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 4 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_04,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 5 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_05,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 6 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_06,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 7 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_07,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 8 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_08,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 9 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_09,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 10 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_10,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 11 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_11,
       CAST(COALESCE(SUM(CASE WHEN month(o.order_date) = 12 THEN i.quantity * i.unit_price END), 0) AS DECIMAL(31,2)) AS rev_2024_12
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
WHERE i.product_id IS NOT NULL AND o.status = 'completed'
  AND o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2025-01-01'
GROUP BY 1
