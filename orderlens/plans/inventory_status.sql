-- Per product with stock or sales in the 90 days to 2024-11-30: rate, cover, status, reorder, position.
WITH o AS (
    SELECT id, order_date FROM shop_orders
    WHERE status = 'completed'
      AND order_date >= TIMESTAMP '2024-09-02' AND order_date < TIMESTAMP '2024-12-01'
), s AS (
    SELECT i.product_id, SUM(i.quantity) AS units, MAX(o.order_date) AS last_ts
    FROM shop_order_items i JOIN o ON o.id = i.order_id
    GROUP BY 1
), b AS (
    SELECT p.id AS product_id, p.name AS product_name, p.category, p.stock_quantity,
           CAST(COALESCE(p.stock_quantity, 0) AS HUGEINT) AS st, CAST(COALESCE(s.units, 0) AS HUGEINT) AS u,
           s.last_ts
    FROM shop_products p LEFT JOIN s ON s.product_id = p.id
), k AS (
    SELECT *,
           CASE WHEN u <= 0 THEN 'Dead Stock' WHEN st * 90 < 7 * u THEN 'Critical'
                WHEN st * 90 < 30 * u THEN 'Low' WHEN st * 90 <= 90 * u THEN 'Adequate'
                ELSE 'Overstocked' END AS status
    FROM b WHERE st > 0 OR u > 0
)
SELECT product_id, product_name, category, stock_quantity,
       CAST(u AS BIGINT) AS units_sold_90,
       CAST(sign(u) * ((2 * abs(u) * 100 + 90) // 180) AS DOUBLE) / 100 AS daily_sales_rate,
       CASE WHEN u > 0 THEN CAST(sign(st) * ((2 * abs(st * 90) * 100 + u) // (2 * u)) AS DOUBLE) / 100
       END AS days_until_stockout,
       CAST(last_ts AS DATE) AS last_order_date,
       status AS stock_status,
       CAST(GREATEST(CEIL(CAST(u * 45 AS DOUBLE) / 90) - st, 0) AS BIGINT) AS reorder_quantity,
       CAST(ROW_NUMBER() OVER (
           ORDER BY CASE status WHEN 'Critical' THEN 0 WHEN 'Low' THEN 1 WHEN 'Adequate' THEN 2
                                WHEN 'Dead Stock' THEN 3 ELSE 4 END,
                    CASE WHEN u > 0 THEN CAST(st * 90 AS DOUBLE) / CAST(u AS DOUBLE) END NULLS FIRST,
                    product_id) AS BIGINT) AS position
FROM k
