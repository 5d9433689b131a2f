-- Gap-free daily completed sales from 2024-09-02 to 2024-11-30 with 7-day averages and a flag.
WITH spine AS (
    SELECT CAST(d AS DATE) AS sales_date
    FROM generate_series(TIMESTAMP '2024-09-02', TIMESTAMP '2024-11-30', INTERVAL 1 DAY) t(d)
), daily AS (
    SELECT CAST(order_date AS DATE) AS sales_date, COUNT(*) AS n,
           SUM(COALESCE(total_amount, 0)) AS rev
    FROM shop_orders
    WHERE status = 'completed'
      AND order_date >= TIMESTAMP '2024-09-02' AND order_date < TIMESTAMP '2024-12-01'
    GROUP BY 1
), f AS (
    SELECT s.sales_date, COALESCE(d.n, 0) AS n, COALESCE(d.rev, 0) AS rev
    FROM spine s LEFT JOIN daily d USING (sales_date)
), w AS (
    SELECT *, CAST(rev * 100 AS HUGEINT) AS rev_c,
           CAST(SUM(rev) OVER win * 100 AS HUGEINT) AS sum_c,
           CAST(SUM(n) OVER win AS HUGEINT) AS sum_n,
           CAST(COUNT(*) OVER win AS HUGEINT) AS k
    FROM f WINDOW win AS (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), x AS (SELECT *, rev_c * k - sum_c AS gap FROM w)
SELECT sales_date,
       CAST(n AS BIGINT) AS total_orders,
       CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(sign(sum_c) * ((2 * abs(sum_c) + k) // (2 * k)) AS DOUBLE) / 100 AS avg_7_days_revenue,
       CAST((2 * 100 * sum_n + k) // (2 * k) AS DOUBLE) / 100 AS avg_7_days_orders,
       CASE WHEN sum_c = 0 THEN NULL
            ELSE CAST(sign(gap) * sign(sum_c) * ((2 * abs(gap) * 10000 + abs(sum_c)) // (2 * abs(sum_c)))
                      AS DOUBLE) / 100 END AS current_date_revenue_vs_7_days_avg_pct,
       strftime(sales_date, '%a') AS day_of_week,
       CASE WHEN sum_c <> 0 AND abs(gap) * 100 > 30 * abs(sum_c) THEN 'Need to be Check'
            ELSE 'Normal' END AS flag
FROM x
