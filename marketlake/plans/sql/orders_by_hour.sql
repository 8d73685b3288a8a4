SELECT purchase_hour, CAST(count(*) AS BIGINT) AS orders
FROM delivered_orders WHERE purchase_hour IS NOT NULL GROUP BY purchase_hour
