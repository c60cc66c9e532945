WITH recent AS (
    SELECT *, event_time >= TIMESTAMP '2025-09-24' AS in_week
    FROM ${attribute_events}
    WHERE event_time >= TIMESTAMP '2025-09-01'
)
SELECT customer_id,
       count(*) FILTER (event_type = 'page_view' AND in_week) AS page_view_cnt_7d,
       count(*) FILTER (event_type = 'page_view') AS page_view_cnt_30d,
       count(*) FILTER (event_type = 'add_to_cart' AND in_week) AS add_to_cart_cnt_7d,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_cnt_30d,
       count(*) FILTER (event_type = 'checkout' AND in_week) AS checkout_cnt_7d,
       count(*) FILTER (event_type = 'checkout') AS checkout_cnt_30d,
       count(*) FILTER (event_type = 'purchase' AND in_week) AS purchase_cnt_7d,
       count(*) FILTER (event_type = 'purchase') AS purchase_cnt_30d,
       count(DISTINCT product_id) FILTER (in_week) AS unique_products_7d,
       count(DISTINCT product_id) AS unique_products_30d
FROM ${clean_customers}
LEFT JOIN recent USING (customer_id)
GROUP BY customer_id
