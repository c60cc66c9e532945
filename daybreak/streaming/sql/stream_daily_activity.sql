SELECT customer_id,
       event_time::DATE AS activity_date,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'page_view') AS page_view_cnt,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_cnt,
       count(*) FILTER (event_type = 'checkout') AS checkout_cnt,
       count(*) FILTER (event_type = 'purchase') AS purchase_cnt,
       count(DISTINCT product_id) AS unique_products
FROM ${attributed_events}
WHERE customer_id IS NOT NULL
GROUP BY ALL
