SELECT 'dim_customers' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
       customer_city AS city, customer_state AS state
FROM clean_customers)) AS BIGINT) AS rows_offered, CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
       customer_city AS city, customer_state AS state
FROM clean_customers))) AS BIGINT) AS rows_inserted
UNION ALL
SELECT 'dim_products' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT product_id, product_category_name, product_category_name_english,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM clean_products)) AS BIGINT) AS rows_offered, CAST((SELECT count(*) FROM (SELECT DISTINCT product_id FROM (SELECT DISTINCT product_id, product_category_name, product_category_name_english,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM clean_products))) AS BIGINT) AS rows_inserted
UNION ALL
SELECT 'dim_sellers' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city,
       seller_state AS state
FROM clean_sellers)) AS BIGINT) AS rows_offered, CAST((SELECT count(*) FROM (SELECT DISTINCT seller_id FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city,
       seller_state AS state
FROM clean_sellers))) AS BIGINT) AS rows_inserted
UNION ALL
SELECT 'dim_dates' AS table_name, CAST((SELECT count(*) FROM (SELECT * FROM dim_dates)) AS BIGINT) AS rows_offered, CAST((SELECT count(*) FROM (SELECT DISTINCT date_id FROM (SELECT * FROM dim_dates))) AS BIGINT) AS rows_inserted
UNION ALL
SELECT 'dim_payments' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM clean_payments)) AS BIGINT) AS rows_offered, CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM clean_payments))) AS BIGINT) AS rows_inserted
UNION ALL
SELECT 'dim_order_items' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value,
       item_total_value
FROM clean_order_items)) AS BIGINT) AS rows_offered, CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value,
       item_total_value
FROM clean_order_items))) AS BIGINT) AS rows_inserted
UNION ALL
SELECT 'fact_orders' AS table_name, CAST((SELECT count(*) FROM (SELECT * FROM fact_orders)) AS BIGINT) AS rows_offered, CAST((SELECT count(*) FROM (SELECT DISTINCT order_id FROM (SELECT * FROM fact_orders))) AS BIGINT) AS rows_inserted
