WITH raw AS (
    SELECT 'shop_customers' AS table_name, customer_id AS row_id, seq, signup_time AS row_time,
           [signup_date, nickname] AS content
    FROM ${parsed_customers}
    UNION ALL
    SELECT 'shop_sessions', session_id, seq, start_time,
           [customer_id::TEXT, start_time::TEXT, device]
    FROM shop_sessions
    UNION ALL
    SELECT 'shop_events', event_id, seq, event_time,
           [session_id::TEXT, event_time::TEXT, event_type, product_id::TEXT,
            qty::TEXT, payment, referrer]
    FROM shop_events
    UNION ALL
    SELECT 'shop_orders', order_id, seq, order_time,
           [customer_id::TEXT, order_time::TEXT, total_usd, note]
    FROM shop_orders
)
SELECT table_name, row_id,
       count(*) AS copies,
       count(DISTINCT content) AS versions,
       min(seq) FILTER (row_time IS NOT NULL) AS kept_seq
FROM raw
GROUP BY table_name, row_id
HAVING count(*) > 1
