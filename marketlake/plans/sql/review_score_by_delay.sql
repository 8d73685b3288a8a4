SELECT is_late, CAST(count(*) AS BIGINT) AS rated_orders, avg(CAST(review_score AS DOUBLE)) AS avg_score,
       100.0 * CAST(count_if(sentiment = 'negative') AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS negative_pct
FROM fact_orders WHERE order_status = 'delivered' AND review_score IS NOT NULL GROUP BY is_late
