WITH oc AS (SELECT DISTINCT order_id, product_category_name_english AS category FROM item_categories)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2
