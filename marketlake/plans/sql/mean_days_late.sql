SELECT avg(CAST(delivery_delay_days AS DOUBLE)) AS avg_days_late
FROM delivered_orders WHERE is_late AND delivery_delay_days IS NOT NULL
