WITH pairs AS (SELECT DISTINCT customer_unique_id, order_id FROM delivered_customers),
per_buyer AS (SELECT customer_unique_id, count(*) AS n FROM pairs GROUP BY customer_unique_id)
SELECT CAST(count(*) AS BIGINT) AS buyers, CAST(count_if(n >= 2) AS BIGINT) AS repeat_buyers,
       100.0 * CAST(count_if(n >= 2) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS repeat_pct,
       CAST(coalesce(sum(n), 0) AS DOUBLE) / nullif(count(*), 0) AS orders_per_buyer
FROM per_buyer
