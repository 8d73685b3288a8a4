SELECT seller_id, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM delivered_items WHERE seller_id IS NOT NULL
GROUP BY seller_id ORDER BY revenue DESC, seller_id LIMIT 10
