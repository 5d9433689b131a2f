-- Each stored order status with its count and whether it is an allowed value.
SELECT status, CAST(COUNT(*) AS BIGINT) AS orders,
       COALESCE(status IN ('pending', 'completed', 'cancelled'), FALSE) AS in_domain
FROM shop_orders
GROUP BY 1
