SELECT customer_id, orders_cnt_30d, orders_sum_usd_30d, orders_avg_usd_30d, days_since_last_purchase
FROM ${feature_snapshot}
