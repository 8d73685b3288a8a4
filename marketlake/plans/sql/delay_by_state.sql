SELECT customer_state, CAST(count(*) AS BIGINT) AS orders, CAST(count_if(is_late) AS BIGINT) AS late,
       100.0 * CAST(count_if(is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS late_pct, avg(CASE WHEN is_late AND delivery_delay_days IS NOT NULL THEN CAST(delivery_delay_days AS DOUBLE) END) AS avg_days_late
FROM delivered_customers WHERE customer_state IS NOT NULL GROUP BY customer_state
