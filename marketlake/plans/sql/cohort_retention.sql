WITH active AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
    FROM delivered_customers WHERE order_purchase_timestamp IS NOT NULL
),
cohorts AS (SELECT customer_unique_id, min(month) AS cohort FROM active GROUP BY customer_unique_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort,
       CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS buyers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       100.0 * count(*) / s.cohort_size AS retention_pct
FROM active a JOIN cohorts c ON a.customer_unique_id = c.customer_unique_id
JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, 2, s.cohort_size
