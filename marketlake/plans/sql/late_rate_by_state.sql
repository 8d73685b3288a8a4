SELECT customer_state, CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(is_late) AS BIGINT) AS late, 100.0 * CAST(count_if(is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS late_pct
FROM delivered_customers WHERE customer_state IS NOT NULL
GROUP BY customer_state HAVING count(*) >= 100
ORDER BY late_pct DESC, customer_state LIMIT 10
