WITH c AS (
    SELECT product_category_name_english, CAST(sum(price) AS DECIMAL(28, 2)) AS lost_revenue,
           CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
    FROM item_categories WHERE order_id IN (SELECT order_id FROM cancelled_orders)
    GROUP BY product_category_name_english
)
SELECT *, 100.0 * CAST(lost_revenue AS DOUBLE) / nullif(sum(CAST(lost_revenue AS DOUBLE)) OVER (), 0) AS share_pct
FROM c
