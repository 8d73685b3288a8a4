WITH banded AS (
    SELECT i.product_category_name_english, i.price,
           CASE WHEN i.price < 25 THEN '0-25' WHEN i.price < 50 THEN '25-50'
                WHEN i.price < 100 THEN '50-100' WHEN i.price < 200 THEN '100-200'
                WHEN i.price < 500 THEN '200-500' ELSE '500+' END AS price_band
    FROM item_categories i WHERE i.order_id IN (SELECT order_id FROM delivered_orders)
)
SELECT product_category_name_english, price_band, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(price) AS DECIMAL(28, 2)) AS revenue,
       100.0 * CAST(sum(price) AS DOUBLE)
           / CAST(sum(sum(price)) OVER (PARTITION BY product_category_name_english) AS DOUBLE) AS revenue_share_pct
FROM banded GROUP BY product_category_name_english, price_band
