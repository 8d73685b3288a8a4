WITH buyers AS (
    SELECT customer_id, min(customer_state) AS customer_state, min(customer_unique_id) AS buyer
    FROM clean_customers GROUP BY customer_id
), sold AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS period,
        coalesce(b.customer_state, 'unknown') AS customer_state,
        coalesce(p.product_category_name_english, 'unknown') AS product_category_name_english,
        i.price, o.order_id, o.is_late, b.buyer
    FROM clean_order_items i
    JOIN delivered_orders o USING (order_id)
    LEFT JOIN buyers b ON b.customer_id = o.customer_id
    LEFT JOIN clean_products p ON p.product_id = i.product_id
    WHERE o.order_purchase_timestamp IS NOT NULL
)
SELECT period, customer_state, product_category_name_english,
    CAST(sum(price) AS DECIMAL(28,2)) AS revenue, count(*) AS items,
    count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE is_late) AS late_orders,
    count(DISTINCT buyer) AS buyers
FROM sold GROUP BY CUBE (period, customer_state, product_category_name_english)
HAVING count(*) > 0
