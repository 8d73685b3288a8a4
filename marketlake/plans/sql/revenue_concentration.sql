WITH total AS (SELECT sum(revenue) AS total FROM city_revenue),
ranked AS (
    SELECT row_number() OVER (ORDER BY revenue DESC, customer_city, customer_state) AS rank,
           customer_city, customer_state, revenue
    FROM city_revenue
),
shared AS (
    SELECT r.*, 100.0 * CAST(r.revenue AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0) AS share_pct,
           lead(r.revenue) OVER (ORDER BY r.rank) AS next_revenue
    FROM ranked r CROSS JOIN total t
)
SELECT CAST(rank AS INTEGER) AS rank, customer_city, customer_state, revenue, share_pct,
       sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share_pct,
       CAST(revenue AS DOUBLE) / nullif(CAST(next_revenue AS DOUBLE), 0) AS ratio_to_next
FROM shared QUALIFY rank <= 10
