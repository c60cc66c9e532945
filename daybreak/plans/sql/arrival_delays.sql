WITH raw AS (
    SELECT 'shop_sessions' AS table_name, start_time AS row_time, loaded_at FROM shop_sessions
    UNION ALL
    SELECT 'shop_events', event_time, loaded_at FROM shop_events
    UNION ALL
    SELECT 'shop_orders', order_time, loaded_at FROM shop_orders
)
SELECT table_name, wait_hours,
       count(row_time) AS dated_rows,
       count(*) FILTER (loaded_at >= row_time::DATE + to_hours(24 + wait_hours)) AS missed_rows,
       missed_rows / nullif(dated_rows, 0) AS missed_share
FROM (SELECT *, unnest([0, 1, 6, 24, 72, 168]) AS wait_hours FROM raw)
GROUP BY table_name, wait_hours
