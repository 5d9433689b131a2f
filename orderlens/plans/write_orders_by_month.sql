-- Every order with the first day of its calendar month.
SELECT id, customer_id, order_date, status, total_amount,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month
FROM shop_orders
