-- The snapshot for each row of cutoffs(t), which the enclosing query defines.
WITH periods AS (SELECT t, unnest([7, 30]) AS days FROM cutoffs),
measures AS ${window_measures}
SELECT customer_id,
       t::DATE::VARCHAR AS run_date,
       weekly.page_view_cnt AS page_view_cnt_7d,
       monthly.page_view_cnt AS page_view_cnt_30d,
       weekly.add_to_cart_cnt AS add_to_cart_cnt_7d,
       monthly.add_to_cart_cnt AS add_to_cart_cnt_30d,
       weekly.view_to_cart_conv AS view_to_cart_conv_7d,
       monthly.view_to_cart_conv AS view_to_cart_conv_30d,
       weekly.cart_to_purchase_conv AS cart_to_purchase_conv_7d,
       monthly.cart_to_purchase_conv AS cart_to_purchase_conv_30d,
       weekly.unique_products AS unique_products_7d,
       monthly.unique_products AS unique_products_30d,
       monthly.avg_session_duration_sec AS avg_session_duration_sec_30d,
       weekly.sessions_cnt AS sessions_cnt_7d,
       monthly.sessions_cnt AS sessions_cnt_30d,
       monthly.days_since_last_purchase,
       monthly.orders_cnt AS orders_cnt_30d,
       monthly.orders_sum_usd AS orders_sum_usd_30d,
       monthly.orders_avg_usd AS orders_avg_usd_30d
FROM measures AS weekly
JOIN measures AS monthly USING (customer_id, t)
WHERE weekly.days = 7 AND monthly.days = 30
