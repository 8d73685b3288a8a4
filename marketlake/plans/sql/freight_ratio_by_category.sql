SELECT product_category_name_english, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(price) AS DECIMAL(28, 2)) AS price_total, CAST(sum(freight_value) AS DECIMAL(28, 2)) AS freight_total,
       CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(price) AS DOUBLE), 0) AS freight_ratio
FROM item_categories WHERE freight_value IS NOT NULL GROUP BY product_category_name_english
