WITH m AS (SELECT make_date(d.purchase_year, d.purchase_month, 1) AS period, i.product_category_name_english,
       CAST(sum(i.price) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS items
FROM item_categories i JOIN delivered_orders d ON i.order_id = d.order_id
WHERE d.purchase_year IS NOT NULL AND d.purchase_month IS NOT NULL
GROUP BY 1, 2),
y AS (
    SELECT product_category_name_english, CAST(year(period) AS INTEGER) AS purchase_year, sum(revenue) AS revenue
    FROM m GROUP BY 1, 2
)
SELECT a.product_category_name_english, a.purchase_year, CAST(a.revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(b.revenue AS DECIMAL(28, 2)) AS prior_revenue,
       100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS growth_pct
FROM y a LEFT JOIN y b
  ON b.product_category_name_english = a.product_category_name_english AND b.purchase_year = a.purchase_year - 1
