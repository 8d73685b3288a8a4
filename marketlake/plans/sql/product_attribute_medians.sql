SELECT 'product_name_lenght' AS measure, median(product_name_lenght) AS median, CAST(count(product_name_lenght) AS BIGINT) AS non_null FROM shop_products
UNION ALL
SELECT 'product_description_lenght' AS measure, median(product_description_lenght) AS median, CAST(count(product_description_lenght) AS BIGINT) AS non_null FROM shop_products
UNION ALL
SELECT 'product_photos_qty' AS measure, median(product_photos_qty) AS median, CAST(count(product_photos_qty) AS BIGINT) AS non_null FROM shop_products
UNION ALL
SELECT 'product_weight_g' AS measure, median(product_weight_g) AS median, CAST(count(product_weight_g) AS BIGINT) AS non_null FROM shop_products
UNION ALL
SELECT 'product_length_cm' AS measure, median(product_length_cm) AS median, CAST(count(product_length_cm) AS BIGINT) AS non_null FROM shop_products
UNION ALL
SELECT 'product_height_cm' AS measure, median(product_height_cm) AS median, CAST(count(product_height_cm) AS BIGINT) AS non_null FROM shop_products
UNION ALL
SELECT 'product_width_cm' AS measure, median(product_width_cm) AS median, CAST(count(product_width_cm) AS BIGINT) AS non_null FROM shop_products
