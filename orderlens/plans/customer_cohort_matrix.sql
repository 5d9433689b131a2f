-- Monthly cohorts of 2024: active members, size, retention and revenue in each later month.
WITH cm AS (
    SELECT customer_id,
           CAST(date_trunc('month', order_date) AS DATE) AS month,
           SUM(COALESCE(total_amount, 0)) AS revenue
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND order_date >= TIMESTAMP '2024-01-01 00:00:00'
    GROUP BY 1, 2
), firsts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM cm GROUP BY 1
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts
    WHERE cohort_month < DATE '2025-01-01' GROUP BY 1
), cells AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, cm.month) AS INTEGER) AS k,
           COUNT(*) AS active, SUM(cm.revenue) AS revenue
    FROM firsts f JOIN cm ON cm.customer_id = f.customer_id
    WHERE f.cohort_month < DATE '2025-01-01'
    GROUP BY 1, 2
)
SELECT c.cohort_month, c.k AS months_since_first, CAST(c.active AS BIGINT) AS active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST((2 * c.active * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 100
           AS retention_percent,
       CAST(c.revenue AS DECIMAL(20,2)) AS revenue
FROM cells c JOIN sizes s ON s.cohort_month = c.cohort_month
