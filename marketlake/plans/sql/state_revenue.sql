WITH s AS (
    SELECT customer_state, CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS orders
    FROM delivered_customers WHERE customer_state IS NOT NULL GROUP BY customer_state
)
SELECT customer_state, revenue, orders,
       100.0 * CAST(revenue AS DOUBLE) / nullif(sum(CAST(revenue AS DOUBLE)) OVER (), 0) AS share_pct
FROM s
