-- Every raw row with its time and the reason why it is not prepared for 2025-10-01, or null.
WITH raw AS (
    SELECT 'shop_customers' AS table_name, seq, customer_id AS row_id, signup_time AS row_time,
           true AS has_session
    FROM ${parsed_customers}
    UNION ALL
    SELECT 'shop_sessions', seq, session_id, start_time, true FROM shop_sessions
    UNION ALL
    SELECT 'shop_events', seq, event_id, event_time,
           coalesce(session_id IN (SELECT session_id FROM ${clean_sessions}), false)
    FROM shop_events
    UNION ALL
    SELECT 'shop_orders', seq, order_id, order_time, true FROM shop_orders
)
SELECT table_name, seq, row_id, row_time,
       CASE
           WHEN row_time IS NULL THEN 'invalid_time'
           WHEN seq > min(seq) FILTER (row_time IS NOT NULL) OVER (PARTITION BY table_name, row_id)
               THEN 'duplicate'
           WHEN NOT has_session THEN 'no_session'
           WHEN table_name <> 'shop_customers' AND row_time >= TIMESTAMP '2025-10-01'
               THEN 'after_cutoff'
       END AS reason
FROM raw
