-- The order table with the change feed applied: the latest event of each order wins.
WITH latest AS (
    SELECT order_id AS id, customer_id, order_date, status, total_amount FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM order_feed) WHERE rn = 1
)
SELECT id, customer_id, order_date, status, total_amount FROM shop_orders
WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * FROM latest
