-- Each object with its non-empty lines, and the header that an export should have.
SELECT object_key, body,
       regexp_full_match(object_key, 'run_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+\.csv') AS is_export,
       [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines,
       coalesce(string_split(lines[1], ','), []) AS found,
       [
           'customer_id', 'run_date',
           'page_view_cnt_7d', 'page_view_cnt_30d',
           'add_to_cart_cnt_7d', 'add_to_cart_cnt_30d',
           'view_to_cart_conv_7d', 'view_to_cart_conv_30d',
           'cart_to_purchase_conv_7d', 'cart_to_purchase_conv_30d',
           'unique_products_7d', 'unique_products_30d',
           'avg_session_duration_sec_30d',
           'sessions_cnt_7d', 'sessions_cnt_30d',
           'days_since_last_purchase',
           'orders_cnt_30d', 'orders_sum_usd_30d', 'orders_avg_usd_30d'
       ] AS expected
FROM export_files
