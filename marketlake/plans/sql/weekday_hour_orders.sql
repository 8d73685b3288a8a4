WITH counts AS (
    SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS day_number,
           CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour, count(*) AS orders
    FROM delivered_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(g.day_number AS INTEGER) AS day_number, CAST(h.purchase_hour AS INTEGER) AS purchase_hour,
       CAST(coalesce(c.orders, 0) AS BIGINT) AS orders
FROM (SELECT range AS day_number FROM range(1, 8)) g
CROSS JOIN (SELECT range AS purchase_hour FROM range(0, 24)) h
LEFT JOIN counts c ON c.day_number = g.day_number AND c.purchase_hour = h.purchase_hour
