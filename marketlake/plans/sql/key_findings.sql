WITH monthly AS (SELECT purchase_year, purchase_month, CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS orders,
       make_date(purchase_year, purchase_month, 1) AS period
FROM delivered_orders
WHERE purchase_year IS NOT NULL AND purchase_month IS NOT NULL
GROUP BY purchase_year, purchase_month),
peak AS (
    SELECT strftime(period, '%B %Y') AS peak_month, revenue AS peak_revenue
    FROM monthly ORDER BY revenue DESC, period LIMIT 1
),
late AS (
    SELECT CAST(count_if(is_late) AS BIGINT) AS late, 100.0 * CAST(count_if(is_late) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS late_pct
    FROM delivered_orders
),
category AS (
    SELECT product_category_name_english AS top_category, CAST(sum(price) AS DECIMAL(28, 2)) AS top_category_revenue
    FROM item_categories GROUP BY product_category_name_english
    ORDER BY top_category_revenue DESC, top_category LIMIT 1
),
city AS (
    SELECT array_to_string(list_transform(range(1, length(customer_city) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(customer_city, i - 1, 1), '\p{L}') THEN upper(substr(customer_city, i, 1)) ELSE lower(substr(customer_city, i, 1)) END), '') AS top_city, revenue AS top_city_revenue
    FROM city_revenue ORDER BY revenue DESC, customer_city, customer_state LIMIT 1
)
SELECT peak.peak_month, peak.peak_revenue, late.late, late.late_pct, category.top_category,
       category.top_category_revenue, city.top_city, city.top_city_revenue
FROM (SELECT 1 AS one) o
LEFT JOIN peak ON true LEFT JOIN late ON true LEFT JOIN category ON true LEFT JOIN city ON true
