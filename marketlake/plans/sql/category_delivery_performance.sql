WITH oc AS (SELECT DISTINCT order_id, product_category_name_english FROM item_categories)
SELECT oc.product_category_name_english, CAST(count(*) AS BIGINT) AS orders,
       CAST(count_if(d.is_late) AS BIGINT) AS late, 100.0 * CAST(count_if(d.is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS late_pct,
       avg(CASE WHEN d.is_late AND d.delivery_delay_days IS NOT NULL THEN CAST(d.delivery_delay_days AS DOUBLE) END) AS avg_days_late
FROM oc JOIN delivered_orders d ON oc.order_id = d.order_id
GROUP BY oc.product_category_name_english
