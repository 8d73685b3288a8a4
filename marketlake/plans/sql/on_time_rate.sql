SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(is_late) AS BIGINT) AS late,
       CAST(count(*) - count_if(is_late) AS BIGINT) AS on_time,
       100.0 * CAST(count_if(is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS late_pct,
       100.0 * CAST(count(*) - count_if(is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS on_time_pct
FROM delivered_orders
