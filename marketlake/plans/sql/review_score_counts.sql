SELECT review_score, CAST(count(*) AS BIGINT) AS reviews
FROM clean_reviews WHERE review_score IS NOT NULL GROUP BY review_score
