WITH sellers AS (SELECT DISTINCT seller_id FROM clean_order_items WHERE seller_id IS NOT NULL),
rev AS (SELECT seller_id, sum(price) AS revenue FROM delivered_items WHERE seller_id IS NOT NULL GROUP BY seller_id),
banded AS (
    SELECT CASE WHEN r.avg_score IS NULL THEN 'unrated' WHEN r.avg_score < 3 THEN 'low'
                WHEN r.avg_score < 4 THEN 'middle' ELSE 'high' END AS band,
           s.seller_id, v.revenue
    FROM sellers s LEFT JOIN seller_ratings r ON r.seller_id = s.seller_id
    LEFT JOIN rev v ON v.seller_id = s.seller_id
),
bands AS (SELECT * FROM (VALUES ('low'), ('middle'), ('high'), ('unrated')) t(band))
SELECT b.band, CAST(count(x.seller_id) AS BIGINT) AS sellers,
       CAST(coalesce(sum(x.revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM bands b LEFT JOIN banded x ON x.band = b.band GROUP BY b.band
