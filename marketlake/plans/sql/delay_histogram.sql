WITH v AS (
    SELECT CAST(CASE WHEN delivery_delay_days > 60 THEN 60 ELSE delivery_delay_days END AS DOUBLE) AS x
    FROM delivered_orders WHERE is_late AND delivery_delay_days IS NOT NULL
),
b AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v HAVING count(*) > 0
),
counts AS (
    SELECT least(CAST(floor((x - lo) * 30 / (hi - lo)) AS INTEGER) + 1, 30) AS bin, count(*) AS n
    FROM v CROSS JOIN b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30) AS bin_lo,
       b.lo + g.bin * ((b.hi - b.lo) / 30) AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS orders
FROM b CROSS JOIN (SELECT range AS bin FROM range(1, 31)) g
LEFT JOIN counts c ON c.bin = g.bin
