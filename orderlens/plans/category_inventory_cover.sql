-- Per category of products with stock or sales in the 90 days to 2024-11-30: stock, units and cover.
WITH o AS (
    SELECT id FROM shop_orders
    WHERE status = 'completed'
      AND order_date >= TIMESTAMP '2024-09-02' AND order_date < TIMESTAMP '2024-12-01'
), s AS (
    SELECT i.product_id, SUM(i.quantity) AS units
    FROM shop_order_items i JOIN o ON o.id = i.order_id
    GROUP BY 1
), b AS (
    SELECT p.category,
           CAST(COALESCE(p.stock_quantity, 0) AS HUGEINT) AS st, CAST(COALESCE(s.units, 0) AS HUGEINT) AS u
    FROM shop_products p LEFT JOIN s ON s.product_id = p.id
), k AS (
    SELECT *,
           CASE WHEN u <= 0 THEN 'Dead Stock' WHEN st * 90 < 7 * u THEN 'Critical'
                WHEN st * 90 < 30 * u THEN 'Low' WHEN st * 90 <= 90 * u THEN 'Adequate'
                ELSE 'Overstocked' END AS status,
           GREATEST(CAST(CEIL(CAST(u * 45 AS DOUBLE) / 90) AS HUGEINT) - st, 0) AS reorder
    FROM b WHERE st > 0 OR u > 0
), g AS (
    SELECT category, COUNT(*) AS n, SUM(st) AS st, SUM(u) AS u,
           SUM(CASE WHEN status = 'Critical' THEN 1 ELSE 0 END) AS critical,
           SUM(CASE WHEN status = 'Low' THEN 1 ELSE 0 END) AS low,
           SUM(reorder) AS reorder
    FROM k GROUP BY 1
)
SELECT category, CAST(n AS BIGINT) AS products, CAST(st AS BIGINT) AS total_stock,
       CAST(u AS BIGINT) AS units_sold_90,
       CAST(sign(u) * ((2 * abs(u) * 100 + 90) // 180) AS DOUBLE) / 100 AS daily_sales_rate,
       CASE WHEN u > 0 THEN CAST(sign(st) * ((2 * abs(st * 90) * 100 + u) // (2 * u)) AS DOUBLE) / 100
       END AS days_of_cover,
       CAST(critical AS BIGINT) AS critical_products, CAST(low AS BIGINT) AS low_products,
       CAST(reorder AS BIGINT) AS reorder_quantity
FROM g
