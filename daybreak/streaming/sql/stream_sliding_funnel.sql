WITH windowed AS (
    SELECT *, unnest(range(1, window_days + 1))::INTEGER AS age
    FROM (SELECT event_time, event_type, unnest([7, 30]) AS window_days FROM ${clean_events})
)
SELECT (event_time::DATE + age)::VARCHAR AS run_date,
       window_days,
       count(*) FILTER (event_type = 'page_view') AS page_view_cnt,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_cnt,
       count(*) FILTER (event_type = 'checkout') AS checkout_cnt,
       count(*) FILTER (event_type = 'purchase') AS purchase_cnt,
       coalesce(add_to_cart_cnt / nullif(page_view_cnt, 0), 0) AS view_to_cart_conv,
       coalesce(purchase_cnt / nullif(add_to_cart_cnt, 0), 0) AS cart_to_purchase_conv
FROM windowed
GROUP BY run_date, window_days
