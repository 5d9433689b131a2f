-- Days whose sales document, sent at 08:00 on the next day, no longer matches the orders.
WITH versions AS (
    SELECT id, order_date, status, total_amount, NULL::TIMESTAMP AS event_time, NULL::BIGINT AS event_id,
           NULL::TIMESTAMP AS ingested_at
    FROM shop_orders
    UNION ALL
    SELECT DISTINCT order_id, order_date, status, total_amount, event_time, event_id, ingested_at FROM order_feed
), pairs AS (
    SELECT DISTINCT id, CAST(order_date AS DATE) AS day FROM versions
    WHERE status = 'completed' AND order_date IS NOT NULL
), candidates AS (
    SELECT p.day, v.*, v.ingested_at IS NULL OR v.ingested_at <= p.day + INTERVAL 32 HOUR AS in_time
    FROM pairs p JOIN versions v ON v.id = p.id
), picked AS (
    SELECT * FROM (SELECT 'sent' AS side, * FROM candidates WHERE in_time
                   QUALIFY ROW_NUMBER() OVER (PARTITION BY id, day ORDER BY event_time DESC NULLS LAST,
                                              event_id DESC NULLS LAST) = 1)
    UNION ALL
    SELECT * FROM (SELECT 'current' AS side, * FROM candidates
                   QUALIFY ROW_NUMBER() OVER (PARTITION BY id, day ORDER BY event_time DESC NULLS LAST,
                                              event_id DESC NULLS LAST) = 1)
), counted AS (
    SELECT side, day, id, total_amount FROM picked WHERE status = 'completed' AND CAST(order_date AS DATE) = day
), totals AS (
    SELECT side, day, SUM(COALESCE(total_amount, 0)) AS revenue, COUNT(*) AS n FROM counted GROUP BY 1, 2
), top AS (
    SELECT side, day, category FROM (
        SELECT c.side, c.day, p.category, SUM(i.quantity * i.unit_price) AS revenue
        FROM counted c JOIN shop_order_items i ON i.order_id = c.id JOIN shop_products p ON p.id = i.product_id
        GROUP BY 1, 2, 3)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY side, day ORDER BY revenue DESC, category ASC NULLS LAST) = 1
), documents AS (
    SELECT s.side, d.day, COALESCE(t.revenue, 0) AS revenue, COALESCE(t.n, 0) AS n,
           CASE WHEN top.day IS NULL THEN 'N/A' ELSE top.category END AS category
    FROM (SELECT DISTINCT day FROM totals) d CROSS JOIN (VALUES ('sent'), ('current')) s(side)
    LEFT JOIN totals t ON t.side = s.side AND t.day = d.day
    LEFT JOIN top ON top.side = s.side AND top.day = d.day
)
SELECT s.day AS date, CAST(s.revenue AS DECIMAL(20,2)) AS sent_revenue, CAST(s.n AS BIGINT) AS sent_orders,
       s.category AS sent_top_category, CAST(c.revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(c.n AS BIGINT) AS total_orders,
       CASE WHEN c.n = 0 THEN 0.0
            ELSE CAST(sign(c.revenue) * ((2 * CAST(abs(c.revenue) * 100 AS HUGEINT) + c.n) // (2 * c.n)) AS DOUBLE) / 100
       END AS average_order_value,
       c.category AS top_category
FROM documents s JOIN documents c ON c.day = s.day AND c.side = 'current'
WHERE s.side = 'sent' AND (s.revenue <> c.revenue OR s.n <> c.n OR s.category IS DISTINCT FROM c.category)
