WITH t AS (
    SELECT make_date(d.purchase_year, d.purchase_month, 1) AS period, p.payment_type,
           CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.payment_value) AS DECIMAL(28, 2)) AS total_value
    FROM clean_payments p JOIN delivered_orders d ON p.order_id = d.order_id
    WHERE p.payment_type IS NOT NULL AND d.purchase_year IS NOT NULL AND d.purchase_month IS NOT NULL
    GROUP BY 1, 2
)
SELECT period, payment_type, payments, total_value,
       100.0 * CAST(total_value AS DOUBLE)
       / nullif(sum(CAST(total_value AS DOUBLE)) OVER (PARTITION BY period), 0) AS share_pct
FROM t
