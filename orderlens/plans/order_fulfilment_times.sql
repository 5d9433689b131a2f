-- Per order month: hours from placement to the first completed event in the feed, and the share cancelled.
WITH latest AS (
    SELECT order_id AS id, order_date, status FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM order_feed) WHERE rn = 1
), merged AS (
    SELECT id, order_date, status FROM shop_orders WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL SELECT * FROM latest
), done AS (
    SELECT order_id AS id, MIN(event_time) AS done_at FROM order_feed WHERE status = 'completed' GROUP BY 1
), timed AS (
    SELECT CAST(date_trunc('month', m.order_date) AS DATE) AS month, m.status, d.done_at,
           date_diff('microsecond', m.order_date, d.done_at) / 3600000000 AS hours
    FROM merged m LEFT JOIN done d ON d.id = m.id WHERE m.order_date IS NOT NULL
)
SELECT month, COUNT(*) AS orders, COUNT(done_at) AS completed_in_feed,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
       CAST((2 * 10000 * COUNT(*) FILTER (status = 'cancelled') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100
           AS cancelled_percent
FROM timed GROUP BY 1
