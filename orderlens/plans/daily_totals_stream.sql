-- Completed orders, revenue and average order value per order day over the feed's current rows.
WITH latest AS (
    SELECT order_date, status, total_amount FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM order_feed) WHERE rn = 1
), d AS (
    SELECT CAST(order_date AS DATE) AS date, COUNT(*) AS n, SUM(COALESCE(total_amount, 0)) AS rev
    FROM latest WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1
), c AS (SELECT *, CAST(rev * 100 AS HUGEINT) AS rev_c FROM d)
SELECT date, CAST(n AS BIGINT) AS total_orders, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + n) // (2 * n)) AS DOUBLE) / 100 AS average_order_value
FROM c
