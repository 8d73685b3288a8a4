WITH t AS (
    SELECT payment_type, CAST(count(*) AS BIGINT) AS transactions,
           CAST(sum(payment_value) AS DECIMAL(28, 2)) AS total_value
    FROM clean_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
)
SELECT payment_type, transactions, total_value,
       CAST(total_value AS DOUBLE) / transactions AS avg_value,
       100.0 * CAST(total_value AS DOUBLE) / nullif(sum(CAST(total_value AS DOUBLE)) OVER (), 0) AS share_pct
FROM t
