WITH handed AS (
    SELECT i.seller_id, count(*) AS items,
           count_if(o.order_delivered_carrier_date > i.shipping_limit_date) AS breached
    FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
    WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY i.seller_id
), arrived AS (
    SELECT p.seller_id, d.is_late, EXISTS (
        SELECT 1 FROM clean_order_items i WHERE i.seller_id = p.seller_id AND i.order_id = p.order_id
        AND i.shipping_limit_date < d.order_delivered_carrier_date) AS missed
    FROM (SELECT DISTINCT seller_id, order_id FROM clean_order_items) p
    JOIN delivered_orders d ON p.order_id = d.order_id
), judged AS (
    SELECT seller_id, count(*) AS orders, count_if(NOT is_late) AS on_time,
           count_if(is_late AND missed) AS by_seller, count_if(is_late AND NOT missed) AS by_carrier
    FROM arrived GROUP BY seller_id
)
SELECT s.seller_id, CAST(coalesce(h.items, 0) AS BIGINT) AS items,
       100.0 * CAST(h.items - h.breached AS DOUBLE) / CAST(h.items AS DOUBLE) AS handed_on_time_pct,
       CAST(coalesce(j.orders, 0) AS BIGINT) AS orders,
       100.0 * CAST(j.on_time AS DOUBLE) / CAST(j.orders AS DOUBLE) AS delivered_on_time_pct,
       CAST(coalesce(j.by_seller, 0) AS BIGINT) AS late_by_seller,
       CAST(coalesce(j.by_carrier, 0) AS BIGINT) AS late_by_carrier
FROM (SELECT DISTINCT seller_id FROM clean_order_items WHERE seller_id IS NOT NULL) s
LEFT JOIN handed h ON s.seller_id = h.seller_id LEFT JOIN judged j ON s.seller_id = j.seller_id
