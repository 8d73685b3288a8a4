SELECT customer_id, CAST(count(*) AS BIGINT) AS variants,
       list_sort(list_distinct(list(customer_city))) AS cities
FROM clean_customers GROUP BY customer_id HAVING count(*) >= 2
