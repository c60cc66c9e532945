SELECT order_id, placed.customer_id, order_time, run_date,
       (epoch_us(order_time) - epoch_us(run_date::TIMESTAMP)) // 86400000000 AS snapshot_age_days,
       page_view_cnt_7d, sessions_cnt_30d, orders_sum_usd_30d, days_since_last_purchase
FROM ${clean_orders} AS placed
LEFT JOIN ${feature_backfill} AS dated
    ON dated.customer_id = placed.customer_id AND run_date::TIMESTAMP <= order_time
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC) = 1
