-- Per category: buyers, and those with another order of the category within 90 days of their first.
WITH b AS (
    SELECT DISTINCT o.customer_id, p.category, o.id AS order_id, o.order_date
    FROM shop_order_items i
    JOIN shop_products p ON p.id = i.product_id
    JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
), f AS (
    SELECT customer_id, category, CAST(MIN(order_date) AS DATE) AS first_day
    FROM b GROUP BY 1, 2
), g AS (
    -- The first order is itself within the window, so a repeat means two or more.
    SELECT f.category,
           (SELECT COUNT(*) FROM b b2
            WHERE b2.customer_id = f.customer_id
              AND b2.category IS NOT DISTINCT FROM f.category
              AND CAST(b2.order_date AS DATE) <= f.first_day + 90) >= 2 AS repeated
    FROM f
)
SELECT category, CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(SUM(CASE WHEN repeated THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       CAST((2 * SUM(CASE WHEN repeated THEN 1 ELSE 0 END) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100
           AS repeat_rate_pct
FROM g GROUP BY 1
