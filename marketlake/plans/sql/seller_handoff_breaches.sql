SELECT i.seller_id, CAST(count(*) AS BIGINT) AS items,
       CAST(count_if(o.order_delivered_carrier_date > i.shipping_limit_date) AS BIGINT) AS breached,
       100.0 * CAST(count_if(o.order_delivered_carrier_date > i.shipping_limit_date) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS breach_pct
FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY i.seller_id
