-- Repeat buyers active in 2024: cadence, spread, favourite category, value, trend, lifetime.
WITH o AS (
    SELECT id, customer_id, order_date, total_amount FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL
      AND customer_id IN (SELECT id FROM shop_customers)
), seq AS (
    SELECT *,
           date_diff('day', CAST(LAG(order_date) OVER w AS DATE), CAST(order_date AS DATE)) AS gap,
           ROW_NUMBER() OVER w AS rn,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC, id DESC) AS rrn
    FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, id)
), agg AS (
    SELECT customer_id, COUNT(*) AS n,
           SUM(CASE WHEN year(order_date) = 2024 THEN 1 ELSE 0 END) AS in_year,
           CAST(SUM(gap) AS HUGEINT) AS sg, CAST(COUNT(gap) AS HUGEINT) AS ng,
           STDDEV_POP(gap) AS sd,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS amt_c, COUNT(total_amount) AS amt_n,
           SUM(CASE WHEN rn <= 3 THEN total_amount END) AS fs,
           COUNT(CASE WHEN rn <= 3 THEN total_amount END) AS fn,
           SUM(CASE WHEN rrn <= 3 THEN total_amount END) AS ls,
           COUNT(CASE WHEN rrn <= 3 THEN total_amount END) AS ln,
           date_diff('day', CAST(MIN(order_date) AS DATE), CAST(MAX(order_date) AS DATE)) AS lifetime
    FROM seq GROUP BY 1
), cat AS (
    SELECT o.customer_id, p.category, SUM(i.quantity) AS u
    FROM shop_order_items i JOIN o ON i.order_id = o.id JOIN shop_products p ON p.id = i.product_id
    WHERE p.category IS NOT NULL
    GROUP BY 1, 2
), fav AS (
    SELECT customer_id, string_agg(category, ', ' ORDER BY category) AS cats
    FROM (SELECT *, MAX(u) OVER (PARTITION BY customer_id) AS mu FROM cat)
    WHERE u = mu GROUP BY 1
)
SELECT a.customer_id, c.name AS customer_name, c.email, CAST(a.n AS BIGINT) AS total_orders,
       CAST((2 * a.sg * 100 + a.ng) // (2 * a.ng) AS DOUBLE) / 100 AS avg_days_between_orders,
       round(a.sd, 2) AS stddev_days_between_orders,
       f.cats AS most_frequent_category,
       CASE WHEN a.amt_n = 0 THEN NULL
            ELSE CAST(sign(a.amt_c) * ((2 * abs(a.amt_c) + a.amt_n) // (2 * a.amt_n)) AS DOUBLE) / 100
       END AS avg_order_value,
       CASE WHEN a.fn > 0 AND a.ln > 0 AND a.ls * a.fn > a.fs * a.ln THEN 'Increasing'
            ELSE 'Decreasing' END AS trend_indicator,
       CAST(a.lifetime AS INTEGER) AS customer_lifetime_days
FROM agg a JOIN shop_customers c ON c.id = a.customer_id LEFT JOIN fav f USING (customer_id)
WHERE a.n >= 3 AND a.in_year >= 1
