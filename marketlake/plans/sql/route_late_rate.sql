SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count_if(d.is_late) AS BIGINT) AS late, 100.0 * CAST(count_if(d.is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS late_pct
FROM (SELECT DISTINCT order_id, seller_id FROM clean_order_items WHERE seller_id IS NOT NULL) p
JOIN delivered_orders d ON p.order_id = d.order_id
JOIN clean_customers c ON d.customer_id = c.customer_id
JOIN clean_sellers s ON p.seller_id = s.seller_id
WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
GROUP BY s.seller_state, c.customer_state
