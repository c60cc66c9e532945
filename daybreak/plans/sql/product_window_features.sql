WITH recent AS (
    SELECT *, event_time >= TIMESTAMP '2025-09-24' AS in_week
    FROM ${attribute_events}
    WHERE event_time >= TIMESTAMP '2025-09-01' AND product_id IS NOT NULL
)
SELECT product_id,
       count(*) FILTER (event_type = 'page_view' AND in_week) AS page_view_cnt_7d,
       count(*) FILTER (event_type = 'page_view') AS page_view_cnt_30d,
       count(*) FILTER (event_type = 'add_to_cart' AND in_week) AS add_to_cart_cnt_7d,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_cnt_30d,
       coalesce(add_to_cart_cnt_7d / nullif(page_view_cnt_7d, 0), 0) AS view_to_cart_conv_7d,
       coalesce(add_to_cart_cnt_30d / nullif(page_view_cnt_30d, 0), 0) AS view_to_cart_conv_30d,
       count(DISTINCT customer_id) FILTER (in_week) AS unique_customers_7d,
       count(DISTINCT customer_id) AS unique_customers_30d
FROM recent
GROUP BY product_id
