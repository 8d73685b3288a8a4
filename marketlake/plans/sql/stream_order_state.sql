SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_delivered_customer_date IS NOT NULL DESC,
                 order_delivered_customer_date DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST,
                 order_approved_at DESC NULLS LAST,
                 customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST
    ) AS rn
    FROM clean_orders WHERE order_id IS NOT NULL
) WHERE rn = 1
