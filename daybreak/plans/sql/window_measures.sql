-- Every measure for every clean customer and each row of periods(t, days), which the enclosing
-- query defines.
WITH bounds AS (SELECT t, days, t - to_days(days) AS since FROM periods),
owned AS ${attributed_events},
placed AS ${clean_orders},
browsing AS (
    SELECT customer_id, t, days,
           count(*) FILTER (event_type = 'page_view') AS views,
           count(*) FILTER (event_type = 'add_to_cart') AS carts,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           count(DISTINCT product_id) AS products
    FROM owned JOIN bounds ON event_time >= since AND event_time < t
    GROUP BY ALL
),
lengths AS (
    SELECT visit.customer_id, t, days, visit.session_id,
           coalesce(epoch_us(max(event_time)) - epoch_us(min(event_time)), 0) AS micros
    FROM ${clean_sessions} AS visit
    JOIN bounds ON start_time >= since AND start_time < t
    LEFT JOIN owned ON owned.session_id = visit.session_id AND event_time < t
    GROUP BY ALL
),
visits AS (
    SELECT customer_id, t, days, count(*) AS started, sum(micros)::DOUBLE / 1e6 AS seconds
    FROM lengths
    GROUP BY ALL
),
spending AS (
    SELECT customer_id, t, days,
           count(*) FILTER (order_time >= since) AS bought,
           sum(total_usd) FILTER (order_time >= since) AS usd,
           max(order_time) AS latest
    FROM placed JOIN bounds ON order_time < t
    GROUP BY ALL
)
SELECT customer_id, t, days,
       coalesce(views, 0) AS page_view_cnt,
       coalesce(carts, 0) AS add_to_cart_cnt,
       coalesce(carts / nullif(views, 0), 0) AS view_to_cart_conv,
       coalesce(purchases / nullif(carts, 0), 0) AS cart_to_purchase_conv,
       coalesce(products, 0) AS unique_products,
       coalesce(started, 0) AS sessions_cnt,
       coalesce(seconds / started, 0) AS avg_session_duration_sec,
       coalesce(bought, 0) AS orders_cnt,
       coalesce(usd, 0) AS orders_sum_usd,
       coalesce(usd / nullif(bought, 0), 0) AS orders_avg_usd,
       coalesce((epoch_us(t) - epoch_us(latest)) // 86400000000, -1) AS days_since_last_purchase
FROM (SELECT customer_id, t, days FROM ${clean_customers}, bounds)
LEFT JOIN browsing USING (customer_id, t, days)
LEFT JOIN visits USING (customer_id, t, days)
LEFT JOIN spending USING (customer_id, t, days)
