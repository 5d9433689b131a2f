-- Per product, the five products most often bought in the same completed order, with their lift.
WITH basket AS (
    SELECT DISTINCT i.order_id, i.product_id FROM shop_order_items i
    WHERE i.quantity > 0 AND i.product_id IN (SELECT id FROM shop_products)
      AND i.order_id IN (SELECT id FROM shop_orders WHERE status = 'completed')
), held AS (
    SELECT product_id, COUNT(*) AS n FROM basket GROUP BY 1
), pair AS (
    SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS together
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS r FROM pair
)
SELECT r.product_id, r.companion_id, CAST(r.r AS INT) AS rank, r.together AS orders_together,
       CAST(r.together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM basket) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM ranked r JOIN held a ON a.product_id = r.product_id JOIN held b ON b.product_id = r.companion_id
WHERE r.r <= 5
