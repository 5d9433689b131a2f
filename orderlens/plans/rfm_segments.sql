-- Recency, frequency and monetary scores with a segment, as of 2024-11-30.
WITH o AS (
    SELECT customer_id, MAX(order_date) AS last_ts, COUNT(*) AS n,
           SUM(COALESCE(total_amount, 0)) AS m
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL AND order_date < TIMESTAMP '2024-12-01'
      AND customer_id IN (SELECT id FROM shop_customers)
    GROUP BY 1
), s AS (
    SELECT o.*, c.name, c.email,
           date_diff('day', CAST(o.last_ts AS DATE), DATE '2024-11-30') AS r,
           NTILE(5) OVER (ORDER BY o.m, o.customer_id) AS ms
    FROM o JOIN shop_customers c ON c.id = o.customer_id
), t AS (
    SELECT *,
           (CASE WHEN r <= 30 THEN 5 WHEN r <= 90 THEN 4 WHEN r <= 180 THEN 3 WHEN r <= 365 THEN 2 ELSE 1 END)
         + (CASE WHEN n >= 20 THEN 5 WHEN n >= 11 THEN 4 WHEN n >= 6 THEN 3 WHEN n >= 3 THEN 2 ELSE 1 END)
         + ms AS score
    FROM s
)
SELECT customer_id, name AS customer_name, email, CAST(r AS INTEGER) AS recency_days,
       CAST(n AS BIGINT) AS frequency_count, CAST(m AS DECIMAL(20,2)) AS monetary_value,
       CAST(score AS INTEGER) AS rfm_score,
       CASE WHEN score >= 12 THEN 'Champions' WHEN score >= 9 THEN 'Loyal'
            WHEN score >= 6 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM t
