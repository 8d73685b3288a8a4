SELECT CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_order_value), 0) AS DOUBLE) / nullif(count(*), 0) AS revenue_per_order
FROM delivered_orders
