-- Favourite category by units per customer, tied names joined alphabetically.
WITH cat AS (
    SELECT o.customer_id, p.category, SUM(i.quantity) AS u
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND p.category IS NOT NULL
    GROUP BY 1, 2
), best AS (
    SELECT *, MAX(u) OVER (PARTITION BY customer_id) AS mu FROM cat
)
SELECT customer_id, string_agg(category, ', ' ORDER BY category) AS favourite_categories,
       CAST(MAX(u) AS BIGINT) AS top_units, COUNT(*) > 1 AS tied
FROM best WHERE u = mu
GROUP BY 1
