WITH sellers AS (SELECT DISTINCT seller_id FROM clean_order_items WHERE seller_id IS NOT NULL),
sales AS (
    SELECT seller_id, sum(price) AS revenue, count(*) AS items, count(DISTINCT order_id) AS orders
    FROM delivered_items WHERE seller_id IS NOT NULL GROUP BY seller_id
),
late_order_ids AS (SELECT order_id FROM delivered_orders GROUP BY order_id HAVING bool_or(is_late)),
late AS (
    SELECT p.seller_id, count(*) AS late_orders
    FROM (SELECT DISTINCT seller_id, order_id FROM delivered_items WHERE seller_id IS NOT NULL) p
    JOIN late_order_ids l ON l.order_id = p.order_id GROUP BY p.seller_id
)
SELECT s.seller_id, CAST(coalesce(a.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(a.items, 0) AS BIGINT) AS items, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(l.late_orders, 0) AS BIGINT) AS late_orders,
       100.0 * CAST(coalesce(l.late_orders, 0) AS DOUBLE) / nullif(CAST(coalesce(a.orders, 0) AS DOUBLE), 0) AS late_pct,
       r.avg_score, CAST(coalesce(r.rated_orders, 0) AS BIGINT) AS rated_orders
FROM sellers s
LEFT JOIN sales a ON a.seller_id = s.seller_id
LEFT JOIN late l ON l.seller_id = s.seller_id
LEFT JOIN seller_ratings r ON r.seller_id = s.seller_id
