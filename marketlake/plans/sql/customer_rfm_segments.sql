WITH r AS (
    SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp, total_order_value
    FROM delivered_customers
), buyers AS (
    SELECT customer_unique_id,
           CAST(floor((SELECT epoch_us(max(order_purchase_timestamp)) FROM clean_orders)
                      / 86400000000 - epoch_us(max(order_purchase_timestamp)) / 86400000000) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS monetary
    FROM r GROUP BY customer_unique_id
), scored AS (
    SELECT *,
           CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
    FROM buyers
)
SELECT *, CASE WHEN recency_score >= 4 AND frequency_score >= 4 THEN 'champion'
               WHEN frequency_score >= 4 THEN 'at_risk' WHEN recency_score >= 4 THEN 'recent'
               WHEN monetary_score >= 4 THEN 'win_back' ELSE 'lost' END AS segment
FROM scored
