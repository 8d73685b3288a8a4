WITH c AS (SELECT product_category_name_english, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(*) AS BIGINT) AS orders
FROM item_categories
GROUP BY product_category_name_english)
SELECT * FROM c ORDER BY revenue DESC, product_category_name_english LIMIT 15
