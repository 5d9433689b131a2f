-- Per product up to 2024-11-30: revenue, units, category rank and share, Oct vs Sep, top flag.
WITH o AS (
    SELECT id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM shop_orders
    WHERE status = 'completed' AND order_date < TIMESTAMP '2024-12-01'
), pp AS (
    SELECT i.product_id, SUM(i.quantity * i.unit_price) AS rev, SUM(i.quantity) AS units,
           COALESCE(SUM(CASE WHEN o.m = DATE '2024-10-01' THEN i.quantity * i.unit_price END), 0) AS last_rev,
           COALESCE(SUM(CASE WHEN o.m = DATE '2024-09-01' THEN i.quantity * i.unit_price END), 0) AS prev_rev
    FROM shop_order_items i JOIN o ON o.id = i.order_id
    GROUP BY 1
), r AS (
    SELECT pp.*, p.name, p.category,
           RANK() OVER (PARTITION BY p.category ORDER BY pp.rev DESC) AS rk,
           COUNT(*) OVER (PARTITION BY p.category) AS n,
           SUM(pp.rev) OVER (PARTITION BY p.category) AS tot
    FROM pp JOIN shop_products p ON p.id = pp.product_id
), c AS (
    SELECT *, CAST(rev * 100 AS HUGEINT) AS rev_c, CAST(tot * 100 AS HUGEINT) AS tot_c,
           CAST((last_rev - prev_rev) * 100 AS HUGEINT) AS ch_c, CAST(prev_rev * 100 AS HUGEINT) AS prev_c
    FROM r
)
SELECT product_id, name AS product_name, category,
       CAST(rev AS DECIMAL(31,2)) AS total_revenue, CAST(units AS BIGINT) AS total_units,
       CAST(rk AS BIGINT) AS revenue_rank,
       CASE WHEN tot_c = 0 THEN NULL
            ELSE CAST(sign(rev_c) * sign(tot_c) * ((2 * abs(rev_c) * 10000 + abs(tot_c)) // (2 * abs(tot_c)))
                      AS DOUBLE) / 100 END AS pct_of_category_revenue,
       CAST(last_rev AS DECIMAL(31,2)) AS last_month_revenue,
       CAST(prev_rev AS DECIMAL(31,2)) AS prev_month_revenue,
       CASE WHEN prev_c = 0 THEN NULL
            ELSE CAST(sign(ch_c) * sign(prev_c) * ((2 * abs(ch_c) * 10000 + abs(prev_c)) // (2 * abs(prev_c)))
                      AS DOUBLE) / 100 END AS mom_revenue_change_pct,
       CASE WHEN n = 1 OR (rk - 1) * 5 <= (n - 1) THEN 'Top 20%' ELSE 'Normal' END AS top_20_flag
FROM c
