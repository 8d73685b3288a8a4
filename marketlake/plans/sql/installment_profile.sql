WITH t AS (
    SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payments,
           CAST(sum(payment_value) AS DECIMAL(28, 2)) AS total_value
    FROM clean_payments WHERE payment_type IS NOT NULL GROUP BY payment_type, payment_installments
)
SELECT payment_type, payment_installments, payments, total_value,
       CAST(total_value AS DOUBLE) / payments AS avg_value,
       100.0 * payments / sum(payments) OVER (PARTITION BY payment_type) AS type_share_pct
FROM t
