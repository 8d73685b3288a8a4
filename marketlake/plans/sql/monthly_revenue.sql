SELECT purchase_year, purchase_month, CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS orders,
       make_date(purchase_year, purchase_month, 1) AS period
FROM delivered_orders
WHERE purchase_year IS NOT NULL AND purchase_month IS NOT NULL
GROUP BY purchase_year, purchase_month
