-- Every order line with its exact revenue.
SELECT id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS line_revenue
FROM shop_order_items
