-- Monthly cohorts of 2024: size, first-month revenue, running total and next-month retention.
WITH cm AS (
    SELECT customer_id,
           CAST(date_trunc('month', order_date) AS DATE) AS month,
           SUM(COALESCE(total_amount, 0)) AS revenue
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL
      AND order_date >= TIMESTAMP '2024-01-01 00:00:00'
    GROUP BY 1, 2
), firsts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM cm GROUP BY 1
), members AS (
    SELECT f.cohort_month, f.customer_id, cm.revenue,
           EXISTS (SELECT 1 FROM cm n
                   WHERE n.customer_id = f.customer_id
                     AND n.month = CAST(f.cohort_month + INTERVAL 1 MONTH AS DATE)) AS retained
    FROM firsts f JOIN cm ON cm.customer_id = f.customer_id AND cm.month = f.cohort_month
    WHERE f.cohort_month < DATE '2025-01-01'
), g AS (
    SELECT cohort_month, COUNT(*) AS new_customers, SUM(revenue) AS revenue,
           SUM(CASE WHEN retained THEN 1 ELSE 0 END) AS retained
    FROM members GROUP BY 1
)
SELECT cohort_month,
       CAST(new_customers AS BIGINT) AS new_customers,
       CAST(revenue AS DECIMAL(20,2)) AS first_month_revenue,
       CAST(SUM(new_customers) OVER (ORDER BY cohort_month) AS BIGINT) AS running_total_customers,
       CAST((2 * retained * 10000 + new_customers) // (2 * new_customers) AS DOUBLE) / 100
           AS retention_rate_percent
FROM g
