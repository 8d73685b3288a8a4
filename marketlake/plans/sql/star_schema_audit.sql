SELECT 'dim_customers' AS table_name, 'repeated_key' AS check_name,
       CAST((SELECT count(*) - count(DISTINCT customer_id) FROM clean_customers) AS BIGINT) AS bad_rows
UNION ALL SELECT 'dim_products', 'repeated_key', (SELECT count(*) - count(DISTINCT product_id) FROM clean_products)
UNION ALL SELECT 'dim_sellers', 'repeated_key', (SELECT count(*) - count(DISTINCT seller_id) FROM clean_sellers)
UNION ALL SELECT 'dim_dates', 'repeated_key', (SELECT count(*) - count(DISTINCT date_id) FROM dim_dates)
UNION ALL SELECT 'dim_payments', 'repeated_key',
    (SELECT count(*) - count(DISTINCT (order_id, payment_sequential)) FROM clean_payments)
UNION ALL SELECT 'dim_order_items', 'repeated_key',
    (SELECT count(*) - count(DISTINCT (order_id, order_item_id)) FROM clean_order_items)
UNION ALL SELECT 'fact_orders', 'repeated_key', (SELECT count(*) - count(DISTINCT order_id) FROM fact_orders)
UNION ALL SELECT 'fact_orders', 'customer_id', (SELECT count(*) FROM fact_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers))
UNION ALL SELECT 'fact_orders', 'purchase_date', (SELECT count(*) FROM fact_orders
    WHERE purchase_date IS NOT NULL AND purchase_date NOT IN (SELECT date_id FROM dim_dates))
UNION ALL SELECT 'fact_orders', 'approved_date', (SELECT count(*) FROM fact_orders
    WHERE approved_date IS NOT NULL AND approved_date NOT IN (SELECT date_id FROM dim_dates))
UNION ALL SELECT 'fact_orders', 'delivered_date', (SELECT count(*) FROM fact_orders
    WHERE delivered_date IS NOT NULL AND delivered_date NOT IN (SELECT date_id FROM dim_dates))
UNION ALL SELECT 'fact_orders', 'estimated_delivery_date', (SELECT count(*) FROM fact_orders
    WHERE estimated_delivery_date IS NOT NULL AND estimated_delivery_date NOT IN (SELECT date_id FROM dim_dates))
UNION ALL SELECT 'dim_order_items', 'order_id', (SELECT count(*) FROM clean_order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders))
UNION ALL SELECT 'dim_order_items', 'product_id', (SELECT count(*) FROM clean_order_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM clean_products))
UNION ALL SELECT 'dim_order_items', 'seller_id', (SELECT count(*) FROM clean_order_items
    WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM clean_sellers))
UNION ALL SELECT 'dim_payments', 'order_id', (SELECT count(*) FROM clean_payments
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders))
