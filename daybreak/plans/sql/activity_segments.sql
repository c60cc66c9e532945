SELECT CASE
           WHEN orders_cnt_30d > 0 THEN 'buying'
           WHEN sessions_cnt_30d > 0 THEN 'browsing'
           WHEN days_since_last_purchase >= 0 THEN 'lapsed'
           ELSE 'inactive'
       END AS segment,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER () AS customer_share,
       avg(sessions_cnt_30d) AS mean_sessions,
       avg(view_to_cart_conv_30d) AS mean_view_to_cart,
       avg(cart_to_purchase_conv_30d) AS mean_cart_to_purchase,
       sum(orders_sum_usd_30d) AS spend_usd
FROM ${feature_snapshot}
GROUP BY segment
