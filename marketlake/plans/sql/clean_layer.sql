-- The clean layer and star schema over the raw tables, as common table expressions.
-- Each query file is a SELECT over these names; reference_sql.py puts the two together.
approved_orders AS (
    SELECT
        o.*,
        o.order_delivered_customer_date IS NOT NULL AS is_delivered,
        coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late,
        CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date))
                   / 86400000000.0) AS INTEGER) AS delivery_delay_days,
        CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
        CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month,
        strftime(o.order_purchase_timestamp, '%b') AS purchase_month_name,
        strftime(o.order_purchase_timestamp, '%A') AS purchase_dayofweek,
        CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
        CAST(quarter(o.order_purchase_timestamp) AS INTEGER) AS purchase_quarter
    FROM shop_orders o
    WHERE o.order_approved_at IS NOT NULL
),
clean_orders AS (
    SELECT DISTINCT * FROM approved_orders
    WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
),
cancelled_orders AS (
    SELECT * FROM approved_orders WHERE order_status IN ('canceled', 'unavailable')
),
named_products AS (
    SELECT
        p.product_id,
        coalesce(p.product_category_name, 'unknown') AS product_category_name,
        p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
        p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
        coalesce(c.product_category_name_english, 'unknown') AS product_category_name_english
    FROM shop_products p
    LEFT JOIN shop_category_names c ON p.product_category_name = c.product_category_name
),
named_product_medians AS (
    SELECT
        median(product_name_lenght) AS m_name, median(product_description_lenght) AS m_desc,
        median(product_photos_qty) AS m_photos, median(product_weight_g) AS m_weight,
        median(product_length_cm) AS m_length, median(product_height_cm) AS m_height,
        median(product_width_cm) AS m_width
    FROM named_products
),
clean_products AS (
    SELECT DISTINCT
        product_id, product_category_name,
        coalesce(product_name_lenght, m_name) AS product_name_lenght,
        coalesce(product_description_lenght, m_desc) AS product_description_lenght,
        coalesce(product_photos_qty, m_photos) AS product_photos_qty,
        coalesce(product_weight_g, m_weight) AS product_weight_g,
        coalesce(product_length_cm, m_length) AS product_length_cm,
        coalesce(product_height_cm, m_height) AS product_height_cm,
        coalesce(product_width_cm, m_width) AS product_width_cm,
        product_category_name_english
    FROM named_products CROSS JOIN named_product_medians
),
clean_reviews AS (
    SELECT DISTINCT
        review_id, order_id, review_score,
        coalesce(review_comment_title, '') AS review_comment_title,
        coalesce(review_comment_message, '') AS review_comment_message,
        review_creation_date, review_answer_timestamp,
        CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
             ELSE 'negative' END AS sentiment
    FROM shop_reviews
),
clean_order_items AS (
    SELECT DISTINCT *, CAST(price + freight_value AS DECIMAL(18, 2)) AS item_total_value
    FROM shop_order_items
    WHERE price > 0
),
clean_payments AS (
    SELECT DISTINCT * FROM shop_payments
    WHERE payment_type IS DISTINCT FROM 'not_defined' AND payment_value > 0
),
clean_customers AS (SELECT DISTINCT * FROM shop_customers),
clean_sellers AS (SELECT DISTINCT * FROM shop_sellers),
order_totals AS (
    SELECT
        order_id,
        CAST(sum(price) AS DECIMAL(28, 2)) AS total_order_value,
        CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28, 2)) AS total_freight_value,
        CAST(count(*) AS BIGINT) AS total_items
    FROM clean_order_items
    GROUP BY order_id
),
review_order AS (
    SELECT order_id, review_score, sentiment,
           review_answer_timestamp IS NULL AS time_missing, review_answer_timestamp AS answered
    FROM clean_reviews
),
latest_score AS (
    SELECT order_id, review_score FROM (
        SELECT order_id, review_score,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY time_missing DESC, answered DESC, review_score DESC) AS rn
        FROM review_order WHERE review_score IS NOT NULL
    ) WHERE rn = 1
),
latest_sentiment AS (
    SELECT order_id, sentiment FROM (
        SELECT order_id, sentiment,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY time_missing DESC, answered DESC,
                                           review_score DESC NULLS LAST) AS rn
        FROM review_order WHERE sentiment IS NOT NULL
    ) WHERE rn = 1
),
latest_review_per_order AS (
    SELECT k.order_id, s.review_score, m.sentiment
    FROM (SELECT DISTINCT order_id FROM clean_reviews) k
    LEFT JOIN latest_score s ON s.order_id = k.order_id
    LEFT JOIN latest_sentiment m ON m.order_id = k.order_id
),
delivered_orders AS (
    SELECT o.*, t.total_order_value, t.total_freight_value, t.total_items
    FROM clean_orders o
    LEFT JOIN order_totals t ON o.order_id = t.order_id
    WHERE o.order_status = 'delivered'
),
delivered_customers AS (
    SELECT d.*, c.customer_unique_id, c.customer_city, c.customer_state
    FROM delivered_orders d
    JOIN clean_customers c ON d.customer_id = c.customer_id
),
delivered_items AS (
    SELECT * FROM clean_order_items WHERE order_id IN (SELECT order_id FROM delivered_orders)
),
item_categories AS (
    SELECT i.*, p.product_category_name_english
    FROM clean_order_items i
    JOIN clean_products p ON i.product_id = p.product_id
),
city_revenue AS (
    SELECT customer_city, customer_state,
           CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(28, 2)) AS revenue,
           CAST(count(*) AS BIGINT) AS orders
    FROM delivered_customers
    WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY customer_city, customer_state
),
fact_orders AS (
    SELECT DISTINCT
        o.order_id, o.customer_id, o.order_status,
        CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
        CAST(o.order_approved_at AS DATE) AS approved_date,
        CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
        CAST(o.order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
        o.is_delivered, o.is_late, o.delivery_delay_days,
        coalesce(o.purchase_year, 0) AS purchase_year,
        coalesce(o.purchase_month, 0) AS purchase_month,
        o.purchase_month_name,
        coalesce(o.purchase_quarter, 0) AS purchase_quarter,
        o.purchase_dayofweek,
        coalesce(o.purchase_hour, 0) AS purchase_hour,
        CAST(t.total_order_value AS DECIMAL(18, 2)) AS total_order_value,
        CAST(t.total_freight_value AS DECIMAL(18, 2)) AS total_freight_value,
        coalesce(t.total_items, 0) AS total_items,
        r.review_score, r.sentiment
    FROM clean_orders o
    LEFT JOIN order_totals t ON o.order_id = t.order_id
    LEFT JOIN latest_review_per_order r ON o.order_id = r.order_id
),
seller_ratings AS (
    SELECT p.seller_id, avg(CAST(f.review_score AS DOUBLE)) AS avg_score,
           CAST(count(*) AS BIGINT) AS rated_orders
    FROM (SELECT DISTINCT seller_id, order_id FROM clean_order_items WHERE seller_id IS NOT NULL) p
    JOIN fact_orders f ON p.order_id = f.order_id
    WHERE f.review_score IS NOT NULL
    GROUP BY p.seller_id
),
dim_dates AS (
    SELECT
        CAST(g.d AS DATE) AS date_id,
        CAST(year(g.d) AS INTEGER) AS year,
        CAST(quarter(g.d) AS INTEGER) AS quarter,
        CAST(month(g.d) AS INTEGER) AS month,
        strftime(g.d, '%b') AS month_name,
        CAST(day(g.d) AS INTEGER) AS day,
        strftime(g.d, '%A') AS day_of_week,
        isodow(g.d) >= 6 AS is_weekend
    FROM (
        SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d
        FROM (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo,
                     max(CAST(order_purchase_timestamp AS DATE)) AS hi
              FROM clean_orders) b
        WHERE lo IS NOT NULL
    ) g
),
sales_by_month AS (
    SELECT make_date(d.purchase_year, d.purchase_month, 1) AS period,
           coalesce(c.customer_state, 'unknown') AS customer_state,
           coalesce(p.product_category_name_english, 'unknown') AS product_category_name_english,
           sum(i.price) AS revenue, count(*) AS items
    FROM clean_order_items i
    JOIN delivered_orders d ON d.order_id = i.order_id
    LEFT JOIN (SELECT customer_id, min(customer_state) AS customer_state FROM clean_customers GROUP BY 1) c
        ON c.customer_id = d.customer_id
    LEFT JOIN clean_products p ON p.product_id = i.product_id
    WHERE d.purchase_year IS NOT NULL AND d.purchase_month IS NOT NULL
    GROUP BY 1, 2, 3
)
