-- Completed orders, revenue and distinct buyers per month, with the change from the month before.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS n,
           SUM(COALESCE(total_amount, 0)) AS rev, COUNT(DISTINCT customer_id) AS buyers
    FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY 1
), c AS (
    SELECT cur.month, cur.n, cur.rev, cur.buyers, prev.n AS prev_n, prev.rev AS prev_rev,
           CAST(cur.rev * 100 AS HUGEINT) AS rev_c,
           CAST((cur.rev - prev.rev) * 100 AS HUGEINT) AS ch_c,
           CAST(prev.rev * 100 AS HUGEINT) AS prev_c,
           CAST(cur.n - prev.n AS HUGEINT) AS ch_n
    FROM m cur LEFT JOIN m prev ON prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
)
SELECT month, CAST(n AS BIGINT) AS total_orders, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(buyers AS BIGINT) AS buyers,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + n) // (2 * n)) AS DOUBLE) / 100 AS average_order_value,
       CAST(prev_rev AS DECIMAL(20,2)) AS prev_month_revenue,
       CASE WHEN prev_c = 0 THEN NULL
            ELSE CAST(sign(ch_c) * sign(prev_c) * ((2 * abs(ch_c) * 10000 + abs(prev_c)) // (2 * abs(prev_c)))
                      AS DOUBLE) / 100 END AS revenue_change_pct,
       CASE WHEN prev_n IS NULL THEN NULL
            ELSE CAST(sign(ch_n) * ((2 * abs(ch_n) * 10000 + prev_n) // (2 * prev_n)) AS DOUBLE) / 100
       END AS orders_change_pct
FROM c
