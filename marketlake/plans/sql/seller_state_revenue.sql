SELECT s.seller_state, CAST(sum(i.price) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(DISTINCT i.seller_id) AS BIGINT) AS active_sellers
FROM delivered_items i JOIN clean_sellers s ON i.seller_id = s.seller_id
WHERE s.seller_state IS NOT NULL GROUP BY s.seller_state
