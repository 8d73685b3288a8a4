WITH per_day AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS date_id, count(*) AS orders,
           coalesce(sum(total_order_value), 0) AS revenue
    FROM delivered_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT d.date_id, d.day_of_week, d.is_weekend, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(28, 2)) AS revenue
FROM dim_dates d LEFT JOIN per_day p ON p.date_id = d.date_id
