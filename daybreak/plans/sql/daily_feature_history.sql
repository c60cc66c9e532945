WITH dated AS (
    SELECT *, unnest(range(1, 31))::INTEGER AS age
    FROM ${attributed_events}
    WHERE customer_id IN (SELECT customer_id FROM ${clean_customers})
)
SELECT customer_id,
       (event_time::DATE + age)::VARCHAR AS run_date,
       count(*) FILTER (event_type = 'page_view' AND age <= 7) AS page_view_cnt_7d,
       count(*) FILTER (event_type = 'page_view') AS page_view_cnt_30d,
       count(*) FILTER (event_type = 'add_to_cart' AND age <= 7) AS add_to_cart_cnt_7d,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_cnt_30d,
       count(*) FILTER (event_type = 'purchase' AND age <= 7) AS purchase_cnt_7d,
       count(*) FILTER (event_type = 'purchase') AS purchase_cnt_30d,
       count(DISTINCT product_id) FILTER (age <= 7) AS unique_products_7d,
       count(DISTINCT product_id) AS unique_products_30d
FROM dated
GROUP BY ALL
