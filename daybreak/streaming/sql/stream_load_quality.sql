WITH raw AS (
    SELECT 'shop_sessions' AS table_name, seq, session_id AS row_id, customer_id AS parent_id,
           start_time AS row_time, loaded_at
    FROM shop_sessions
    UNION ALL
    SELECT 'shop_events', seq, event_id, session_id, event_time, loaded_at FROM shop_events
    UNION ALL
    SELECT 'shop_orders', seq, order_id, customer_id, order_time, loaded_at FROM shop_orders
)
SELECT table_name,
       loaded_at::DATE AS load_date,
       count(*) AS row_count,
       count(*) - count(row_time) AS null_time_rows,
       count(*) - count(parent_id) AS null_parent_rows,
       count(*) FILTER (seq > first_seq) AS repeated_rows,
       count(*) FILTER (loaded_at > row_time + INTERVAL 24 HOURS) AS late_rows
FROM (SELECT *, min(seq) OVER (PARTITION BY table_name, row_id) AS first_seq FROM raw)
GROUP BY ALL
