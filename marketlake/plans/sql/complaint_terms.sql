WITH words AS (
    SELECT row_number() OVER () AS review, sentiment = 'negative' AS negative,
        regexp_extract_all(lower(review_comment_title), '\p{L}[\p{L}\p{M}]*') AS title,
        regexp_extract_all(lower(review_comment_message), '\p{L}[\p{L}\p{M}]*') AS message
    FROM clean_reviews
), found AS (
    SELECT review, negative, unnest(title) AS term FROM words
    UNION SELECT review, negative, unnest(message) FROM words
    UNION SELECT review, negative, title[i] || ' ' || title[i + 1]
        FROM (SELECT *, unnest(range(1, len(title))) AS i FROM words)
    UNION SELECT review, negative, message[i] || ' ' || message[i + 1]
        FROM (SELECT *, unnest(range(1, len(message))) AS i FROM words)
), totals AS (
    SELECT count(DISTINCT review) FILTER (WHERE negative) AS all_negative,
        count(DISTINCT review) FILTER (WHERE NOT negative) AS all_other FROM found
), counted AS (
    SELECT term, count(*) FILTER (WHERE negative) AS negative_reviews,
        count(*) FILTER (WHERE NOT negative) AS other_reviews
    FROM found GROUP BY term
)
SELECT term, negative_reviews, other_reviews,
    (negative_reviews / all_negative) / (nullif(other_reviews, 0) / all_other) AS lift
FROM counted, totals WHERE negative_reviews > 0
