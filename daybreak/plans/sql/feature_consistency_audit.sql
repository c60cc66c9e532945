-- A rule is null for a row that it cannot check.
WITH rules AS (
    SELECT folder_date,
           run_date = folder_date::VARCHAR AS date_label,
           CASE
               WHEN orders_cnt_30d > 0 THEN days_since_last_purchase BETWEEN 0 AND 30
               WHEN orders_cnt_30d <= 0 THEN days_since_last_purchase NOT BETWEEN 0 AND 29
           END AS recency_orders,
           CASE WHEN isfinite(orders_avg_usd_30d) AND isfinite(orders_sum_usd_30d) THEN
               abs(orders_avg_usd_30d * orders_cnt_30d - orders_sum_usd_30d) <= 0.005
           END AS order_average,
           CASE WHEN isfinite(view_to_cart_conv_30d) AND add_to_cart_cnt_30d IS NOT NULL THEN
               abs(view_to_cart_conv_30d - CASE
                   WHEN page_view_cnt_30d > 0 THEN add_to_cart_cnt_30d / page_view_cnt_30d
                   WHEN page_view_cnt_30d <= 0 THEN 0
               END) <= 1e-6
           END AS view_to_cart
    FROM snapshot_archive
)
SELECT folder_date, rule_name,
       count(holds) AS rows_checked,
       count(*) FILTER (NOT holds) AS violations
FROM rules UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (folder_date))))
GROUP BY ALL
