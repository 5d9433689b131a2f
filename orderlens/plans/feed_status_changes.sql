-- Status transitions of each order in event order, plus each order's first event.
WITH e AS (SELECT DISTINCT event_id, order_id, event_time, status FROM order_feed),
s AS (
    SELECT *, LAG(status) OVER w AS prev_status, LAG(event_id) OVER w AS prev_event_id
    FROM e WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)
)
SELECT event_id, order_id, event_time, prev_status AS from_status, status AS to_status
FROM s
WHERE prev_event_id IS NULL OR prev_status IS DISTINCT FROM status
