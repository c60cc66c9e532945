WITH visits AS ${clean_sessions},
activity AS (
    SELECT customer_id, event_time AS happened, 'event ' || event_type AS kind, NULL AS usd
    FROM ${attributed_events}
    UNION ALL
    SELECT customer_id, start_time, 'session', NULL FROM visits
    UNION ALL
    SELECT customer_id, order_time, 'order', total_usd FROM ${clean_orders}
),
earlier AS (
    SELECT session_id, visits.customer_id, start_time, kind, usd,
           happened >= start_time - INTERVAL 168 HOURS AS in_week,
           happened >= start_time - INTERVAL 720 HOURS AS in_month,
           (epoch_us(start_time) - epoch_us(happened)) // 86400000000 AS days_ago
    FROM visits
    LEFT JOIN activity ON activity.customer_id = visits.customer_id AND happened < start_time
    WHERE visits.customer_id IN (SELECT customer_id FROM ${clean_customers})
)
SELECT session_id, customer_id, start_time,
       count(*) FILTER (kind = 'event page_view' AND in_week) AS page_view_cnt_7d,
       count(*) FILTER (kind = 'event page_view' AND in_month) AS page_view_cnt_30d,
       count(*) FILTER (kind = 'event add_to_cart' AND in_week) AS add_to_cart_cnt_7d,
       count(*) FILTER (kind = 'event add_to_cart' AND in_month) AS add_to_cart_cnt_30d,
       count(*) FILTER (kind = 'session' AND in_week) AS sessions_cnt_7d,
       count(*) FILTER (kind = 'session' AND in_month) AS sessions_cnt_30d,
       count(*) FILTER (kind = 'order' AND in_month) AS orders_cnt_30d,
       coalesce(sum(usd) FILTER (in_month), 0) AS orders_sum_usd_30d,
       coalesce(min(days_ago) FILTER (kind = 'order'), -1) AS days_since_last_purchase
FROM earlier
GROUP BY ALL
