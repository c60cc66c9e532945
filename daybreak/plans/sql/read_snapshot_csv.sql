SELECT object_key,
       cells[1]::BIGINT AS customer_id,
       cells[2] AS run_date,
       cells[3]::BIGINT AS page_view_cnt_7d,
       cells[4]::BIGINT AS page_view_cnt_30d,
       cells[5]::BIGINT AS add_to_cart_cnt_7d,
       cells[6]::BIGINT AS add_to_cart_cnt_30d,
       cells[7]::DOUBLE AS view_to_cart_conv_7d,
       cells[8]::DOUBLE AS view_to_cart_conv_30d,
       cells[9]::DOUBLE AS cart_to_purchase_conv_7d,
       cells[10]::DOUBLE AS cart_to_purchase_conv_30d,
       cells[11]::BIGINT AS unique_products_7d,
       cells[12]::BIGINT AS unique_products_30d,
       cells[13]::DOUBLE AS avg_session_duration_sec_30d,
       cells[14]::BIGINT AS sessions_cnt_7d,
       cells[15]::BIGINT AS sessions_cnt_30d,
       cells[16]::BIGINT AS days_since_last_purchase,
       cells[17]::BIGINT AS orders_cnt_30d,
       cells[18]::DOUBLE AS orders_sum_usd_30d,
       cells[19]::DOUBLE AS orders_avg_usd_30d
FROM ${export_data_lines}
WHERE accepted
