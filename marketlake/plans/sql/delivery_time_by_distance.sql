SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km < 100 THEN '0-100' WHEN km < 500 THEN '100-500'
            WHEN km < 1000 THEN '500-1000' WHEN km < 2000 THEN '1000-2000' ELSE '2000+' END AS distance_band,
       CAST(count(*) AS BIGINT) AS shipments, avg(km) AS avg_distance_km,
       avg(days) AS avg_delivery_days, 100.0 * count(*) FILTER (is_late) / count(*) AS late_pct
FROM (
    SELECT d.is_late, epoch(d.order_delivered_customer_date - d.order_purchase_timestamp) / 86400.0 AS days,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km
    FROM delivered_orders d
    JOIN (SELECT DISTINCT order_id, seller_id FROM clean_order_items) i ON i.order_id = d.order_id
    JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix AS zip FROM clean_customers) c
        ON c.customer_id = d.customer_id
    JOIN clean_sellers s ON s.seller_id = i.seller_id
    LEFT JOIN (
        SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM (
            SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
            FROM shop_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180)
        GROUP BY zip) a ON a.zip = c.zip
    LEFT JOIN (
        SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM (
            SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
            FROM shop_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180)
        GROUP BY zip) b ON b.zip = s.seller_zip_code_prefix)
GROUP BY 1
