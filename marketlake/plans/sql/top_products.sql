WITH best AS (
    SELECT product_id, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS items,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders
    FROM delivered_items GROUP BY product_id ORDER BY revenue DESC, product_id LIMIT 10
)
SELECT b.product_id, p.product_category_name_english, b.revenue, b.items, b.orders
FROM best b LEFT JOIN clean_products p ON p.product_id = b.product_id
