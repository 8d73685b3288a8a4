WITH paid AS (SELECT order_id, sum(payment_value) AS paid FROM clean_payments GROUP BY order_id),
billed AS (
    SELECT order_id, sum(price) + coalesce(sum(freight_value), 0) AS billed
    FROM clean_order_items GROUP BY order_id
),
ids AS (SELECT order_id FROM paid UNION SELECT order_id FROM billed),
both_sides AS (
    SELECT ids.order_id, coalesce(paid.paid, 0) AS paid, coalesce(billed.billed, 0) AS billed
    FROM ids LEFT JOIN paid ON paid.order_id = ids.order_id LEFT JOIN billed ON billed.order_id = ids.order_id
)
SELECT order_id, CAST(paid AS DECIMAL(28, 2)) AS paid, CAST(billed AS DECIMAL(28, 2)) AS billed,
       CAST(paid - billed AS DECIMAL(29, 2)) AS difference
FROM both_sides WHERE abs(paid - billed) > 0.01
