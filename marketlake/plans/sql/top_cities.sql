SELECT customer_city, customer_state, revenue, orders,
       array_to_string(list_transform(range(1, length(customer_city) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(customer_city, i - 1, 1), '\p{L}') THEN upper(substr(customer_city, i, 1)) ELSE lower(substr(customer_city, i, 1)) END), '') || chr(10) || '(' || customer_state || ')' AS label
FROM city_revenue ORDER BY revenue DESC, customer_city, customer_state LIMIT 10
