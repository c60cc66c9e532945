-- Each archived row with whether it breaks each check.
WITH listed AS (
    SELECT *,
           [*COLUMNS('_conv_')] AS ratios,
           [*COLUMNS(* EXCLUDE (folder_date, run_date))] AS numbers
    FROM snapshot_archive
)
SELECT * EXCLUDE (ratios, numbers),
       len([x FOR x IN ratios IF x >= 0 AND NOT isnan(x)]) < 4 AS conversion_range,
       run_date IS NULL OR len([x FOR x IN numbers IF NOT isnan(x)]) < 18 AS no_missing,
       (days_since_last_purchase >= -1) IS NOT TRUE AS recency_domain,
       count(*) OVER (PARTITION BY folder_date, customer_id, run_date) > 1 AS unique_key,
       (
           page_view_cnt_7d <= page_view_cnt_30d
           AND add_to_cart_cnt_7d <= add_to_cart_cnt_30d
           AND unique_products_7d <= unique_products_30d
           AND sessions_cnt_7d <= sessions_cnt_30d
       ) IS NOT TRUE AS window_nesting
FROM listed
