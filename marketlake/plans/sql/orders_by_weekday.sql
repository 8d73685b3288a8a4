WITH days AS (
    SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                          (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) t(day_number, purchase_dayofweek)
),
counts AS (
    SELECT purchase_dayofweek, CAST(count(*) AS BIGINT) AS orders
    FROM delivered_orders WHERE purchase_dayofweek IS NOT NULL GROUP BY purchase_dayofweek
)
SELECT CAST(d.day_number AS INTEGER) AS day_number, d.purchase_dayofweek, c.orders,
       d.day_number >= 6 AS is_weekend
FROM days d LEFT JOIN counts c ON c.purchase_dayofweek = d.purchase_dayofweek
