SELECT period, customer_state, product_category_name_english,
       CAST(revenue AS DECIMAL(28, 2)) AS revenue, CAST(prior_revenue AS DECIMAL(28, 2)) AS prior_revenue,
       CAST(revenue - prior_revenue AS DECIMAL(28, 2)) AS change,
       CAST(volume AS DECIMAL(28, 2)) AS volume_effect,
       CAST(revenue - prior_revenue - volume AS DECIMAL(28, 2)) AS price_effect
FROM (
    SELECT *, CASE WHEN prior_items = 0 THEN revenue - prior_revenue ELSE CAST(
        sign(items - prior_items) * ((2 * abs(items - prior_items) * CAST(prior_revenue * 100 AS HUGEINT)
            + prior_items) // (2 * prior_items)) AS DECIMAL(28, 2)) / 100 END AS volume
    FROM (
        SELECT g.*, coalesce(n.revenue, 0) AS revenue, coalesce(n.items, 0) AS items,
               coalesce(p.revenue, 0) AS prior_revenue, coalesce(p.items, 0) AS prior_items
        FROM (
            SELECT period, customer_state, product_category_name_english FROM sales_by_month
            UNION
            SELECT CAST(period + INTERVAL 1 MONTH AS DATE), customer_state, product_category_name_english
            FROM sales_by_month) g
        LEFT JOIN sales_by_month n ON n.period = g.period AND n.customer_state = g.customer_state
            AND n.product_category_name_english = g.product_category_name_english
        LEFT JOIN sales_by_month p ON p.period + INTERVAL 1 MONTH = g.period
            AND p.customer_state = g.customer_state
            AND p.product_category_name_english = g.product_category_name_english
        WHERE g.period > (SELECT min(period) FROM sales_by_month)
          AND g.period <= (SELECT max(period) FROM sales_by_month)))
