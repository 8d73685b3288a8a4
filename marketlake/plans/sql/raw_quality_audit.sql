SELECT 'shop_orders' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_customers' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_order_items' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM shop_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_payments' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM shop_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_payments)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_reviews' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM shop_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_reviews)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_products' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM shop_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_sellers' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM shop_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'shop_orders', 'unapproved', CAST(count_if(order_approved_at IS NULL) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'cancelled_status', CAST(count_if(order_status IN ('canceled', 'unavailable')) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'odd_status', CAST(count_if(order_status IS NOT NULL AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'shop_order_items', 'bad_price', CAST(count_if(price IS NULL OR price <= 0) AS BIGINT) FROM shop_order_items
UNION ALL
SELECT 'shop_order_items', 'unknown_order', CAST(count(*) AS BIGINT) FROM shop_order_items x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'unknown_product', CAST(count(*) AS BIGINT) FROM shop_order_items x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'unknown_seller', CAST(count(*) AS BIGINT) FROM shop_order_items x WHERE x.seller_id IS NOT NULL AND x.seller_id NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'shop_payments', 'bad_value', CAST(count_if(payment_value IS NULL OR payment_value <= 0) AS BIGINT) FROM shop_payments
UNION ALL
SELECT 'shop_payments', 'not_defined_type', CAST(count_if(payment_type = 'not_defined') AS BIGINT) FROM shop_payments
UNION ALL
SELECT 'shop_payments', 'unknown_order', CAST(count(*) AS BIGINT) FROM shop_payments x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_reviews', 'null_score', CAST(count_if(review_score IS NULL) AS BIGINT) FROM shop_reviews
UNION ALL
SELECT 'shop_reviews', 'unknown_order', CAST(count(*) AS BIGINT) FROM shop_reviews x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_products', 'no_category', CAST(count_if(product_category_name IS NULL) AS BIGINT) FROM shop_products
