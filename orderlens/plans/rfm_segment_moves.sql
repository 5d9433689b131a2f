-- Customers per month of 2024 (January to November) and pair of RFM segments, with their spend of the month.
WITH ends AS (
    SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS next_month
    FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-11-01', INTERVAL 1 MONTH) t(m)
), o AS (
    SELECT * FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL AND customer_id IN (SELECT id FROM shop_customers)
), s AS (
    SELECT month, customer_id, COUNT(*) AS n, SUM(COALESCE(total_amount, 0)) AS spend,
           SUM(CASE WHEN order_date >= month THEN COALESCE(total_amount, 0) ELSE 0 END) AS month_spend,
           date_diff('day', CAST(MAX(order_date) AS DATE), CAST(next_month AS DATE)) - 1 AS r
    FROM ends JOIN o ON order_date < next_month
    GROUP BY month, next_month, customer_id
), scored AS (
    SELECT *, NTILE(5) OVER (PARTITION BY month ORDER BY spend, customer_id)
         + (CASE WHEN r <= 30 THEN 5 WHEN r <= 90 THEN 4 WHEN r <= 180 THEN 3 WHEN r <= 365 THEN 2 ELSE 1 END)
         + (CASE WHEN n >= 20 THEN 5 WHEN n >= 11 THEN 4 WHEN n >= 6 THEN 3 WHEN n >= 3 THEN 2 ELSE 1 END) AS score
    FROM s
), named AS (
    SELECT month, customer_id, month_spend,
           CASE WHEN score >= 12 THEN 'Champions' WHEN score >= 9 THEN 'Loyal'
                WHEN score >= 6 THEN 'At Risk' ELSE 'Lost' END AS segment
    FROM scored
)
SELECT t.month, f.segment AS from_segment, t.segment AS to_segment, COUNT(*) AS customers,
       CAST(SUM(t.month_spend) AS DECIMAL(20,2)) AS month_revenue
FROM named t LEFT JOIN named f ON f.customer_id = t.customer_id AND f.month = t.month - INTERVAL 1 MONTH
WHERE t.month >= DATE '2024-01-01'
GROUP BY 1, 2, 3
