SELECT sentiment, CAST(count(*) AS BIGINT) AS reviews,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clean_reviews GROUP BY sentiment
