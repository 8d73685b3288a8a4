WITH a AS (SELECT max(order_purchase_timestamp) AS as_of FROM clean_orders)
SELECT o.order_id, o.customer_id, o.order_estimated_delivery_date,
       CAST(floor((epoch_us(a.as_of) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0) AS INTEGER) AS days_overdue
FROM clean_orders o CROSS JOIN a
WHERE o.order_status = 'shipped' AND o.order_delivered_customer_date IS NULL
  AND o.order_estimated_delivery_date < a.as_of
