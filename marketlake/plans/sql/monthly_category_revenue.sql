SELECT make_date(d.purchase_year, d.purchase_month, 1) AS period, i.product_category_name_english,
       CAST(sum(i.price) AS DECIMAL(28, 2)) AS revenue, CAST(count(*) AS BIGINT) AS items
FROM item_categories i JOIN delivered_orders d ON i.order_id = d.order_id
WHERE d.purchase_year IS NOT NULL AND d.purchase_month IS NOT NULL
GROUP BY 1, 2
