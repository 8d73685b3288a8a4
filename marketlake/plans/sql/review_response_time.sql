SELECT review_score, CAST(count(*) AS BIGINT) AS reviews, avg((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0) AS avg_hours,
       max((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0) AS max_hours
FROM clean_reviews WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY review_score
