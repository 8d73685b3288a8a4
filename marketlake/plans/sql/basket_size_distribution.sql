SELECT CAST(coalesce(total_items, 0) AS BIGINT) AS items_in_order, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS revenue, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM delivered_orders GROUP BY 1
