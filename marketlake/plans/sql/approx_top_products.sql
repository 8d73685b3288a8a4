WITH per AS (SELECT product_id, CAST(count(*) AS BIGINT) AS approx_items FROM clean_order_items GROUP BY product_id)
SELECT product_id, approx_items FROM per
WHERE approx_items >= 0.01 * (SELECT count(*) FROM clean_order_items)
