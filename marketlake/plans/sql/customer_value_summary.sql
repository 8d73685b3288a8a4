WITH r AS (
    SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp, total_order_value
    FROM delivered_customers
)
SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS revenue,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM r GROUP BY customer_unique_id
