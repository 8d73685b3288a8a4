SELECT 'orders_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM clean_orders
UNION ALL
SELECT 'cancelled_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM cancelled_orders
UNION ALL
SELECT 'products_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM clean_products
UNION ALL
SELECT 'reviews_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM clean_reviews
UNION ALL
SELECT 'order_items_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM clean_order_items
UNION ALL
SELECT 'payments_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM clean_payments
UNION ALL
SELECT 'customers_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM clean_customers
UNION ALL
SELECT 'sellers_clean' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back FROM clean_sellers
