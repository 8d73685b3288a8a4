SELECT make_date(purchase_year, purchase_month, 1) AS period, CAST(count(*) AS BIGINT) AS orders,
       CAST(count_if(is_late) AS BIGINT) AS late, 100.0 * CAST(count_if(is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS late_pct
FROM delivered_orders WHERE purchase_year IS NOT NULL AND purchase_month IS NOT NULL
GROUP BY 1
