-- The orders that obey the recommended schema, under the account that is kept for their customer's email.
WITH account AS (
    SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM shop_customers
), kept AS (
    SELECT id, MIN(CASE WHEN email IS NULL OR email = '' THEN id ELSE first END) AS kept_id
    FROM (SELECT id, email, MIN(id) OVER (PARTITION BY email) AS first FROM account) GROUP BY 1
), o AS (
    SELECT id, customer_id, order_date, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, total_amount
    FROM shop_orders
)
SELECT o.id, k.kept_id AS customer_id, o.order_date, o.status, o.total_amount,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month
FROM o LEFT JOIN kept k ON k.id = o.customer_id
WHERE (o.status IS NULL OR o.status IN ('pending', 'completed', 'cancelled'))
  AND (o.customer_id IS NULL OR k.id IS NOT NULL)
