SELECT avg(CAST(review_score AS DOUBLE)) AS avg_rating, CAST(count(*) AS BIGINT) AS rated_orders
FROM fact_orders WHERE review_score IS NOT NULL
