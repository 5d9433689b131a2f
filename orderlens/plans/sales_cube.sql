-- Revenue, units, orders and buyers by month, customer country and product category, with every subtotal.
WITH l AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, c.country, p.category,
           i.quantity, i.quantity * i.unit_price AS revenue, o.id AS order_id, o.customer_id
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id AND o.status = 'completed' AND o.order_date IS NOT NULL
    JOIN shop_products p ON p.id = i.product_id
    LEFT JOIN shop_customers c ON c.id = o.customer_id
)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(country) = 0 AS by_country, GROUPING(category) = 0 AS by_category,
       month, country, category,
       CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS buyers
FROM l GROUP BY CUBE (month, country, category)
HAVING COUNT(*) > 0
