-- Per month of completed orders: order totals against the sum of their lines.
WITH line AS (
    SELECT order_id AS id, SUM(quantity * unit_price) AS line_total FROM shop_order_items GROUP BY 1
), o AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.total_amount, l.line_total
    FROM shop_orders o LEFT JOIN line l ON l.id = o.id
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
)
SELECT month, COUNT(*) AS orders, COUNT(*) FILTER (total_amount = line_total) AS matching_orders,
       COUNT(*) FILTER (total_amount <> line_total) AS differing_orders,
       COUNT(*) FILTER (total_amount IS NULL OR line_total IS NULL) AS incomplete_orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS header_revenue,
       CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(31,2)) AS line_revenue,
       CAST(COALESCE(SUM(total_amount), 0) - COALESCE(SUM(line_total), 0) AS DECIMAL(32,2)) AS difference
FROM o GROUP BY 1
