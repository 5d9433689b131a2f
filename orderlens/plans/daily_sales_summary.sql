-- Per day of November 2024: completed revenue, orders, average order value and top category.
WITH spine AS (
    SELECT CAST(d AS DATE) AS date
    FROM generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2024-11-30', INTERVAL 1 DAY) t(d)
), o AS (
    SELECT id, CAST(order_date AS DATE) AS date, total_amount FROM shop_orders
    WHERE status = 'completed'
      AND order_date >= TIMESTAMP '2024-11-01' AND order_date < TIMESTAMP '2024-12-01'
), daily AS (
    SELECT date, COUNT(*) AS n, CAST(SUM(COALESCE(total_amount, 0)) * 100 AS HUGEINT) AS rev_c,
           SUM(COALESCE(total_amount, 0)) AS rev
    FROM o GROUP BY 1
), cat AS (
    SELECT o.date, p.category, SUM(i.quantity * i.unit_price) AS rev
    FROM shop_order_items i JOIN o ON i.order_id = o.id JOIN shop_products p ON p.id = i.product_id
    GROUP BY 1, 2
), top AS (
    SELECT date, category FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY rev DESC, category ASC NULLS LAST) AS rn
        FROM cat) WHERE rn = 1
)
SELECT s.date,
       CAST(COALESCE(d.rev, 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS total_orders,
       CASE WHEN d.n IS NULL THEN 0.0
            ELSE CAST(sign(d.rev_c) * ((2 * abs(d.rev_c) + d.n) // (2 * d.n)) AS DOUBLE) / 100
       END AS average_order_value,
       CASE WHEN t.date IS NULL THEN 'N/A' ELSE t.category END AS top_category
FROM spine s LEFT JOIN daily d USING (date) LEFT JOIN top t USING (date)
