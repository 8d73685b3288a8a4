SELECT customer_state, CAST(count(*) AS BIGINT) AS orders,
       avg((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0) AS avg_lead_days, max((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0) AS max_lead_days
FROM delivered_customers
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  AND customer_state IS NOT NULL
GROUP BY customer_state
