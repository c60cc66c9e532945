WITH dated AS (
    SELECT *,
           max(order_time::DATE) OVER () + 1 AS next_date,
           order_time >= next_date - 30 AS recent
    FROM ${clean_orders}
)
SELECT customer_id,
       next_date::VARCHAR AS run_date,
       count(*) FILTER (recent) AS orders_cnt_30d,
       coalesce(sum(total_usd) FILTER (recent), 0) AS orders_sum_usd_30d,
       coalesce(avg(total_usd) FILTER (recent), 0) AS orders_avg_usd_30d,
       (epoch_us(next_date::TIMESTAMP) - epoch_us(max(order_time))) // 86400000000
           AS days_since_last_purchase
FROM dated
WHERE customer_id IS NOT NULL
GROUP BY customer_id, next_date
