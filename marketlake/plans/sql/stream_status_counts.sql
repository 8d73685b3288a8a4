SELECT order_status, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_status
