SELECT 'shop_events' AS child_table, 'shop_sessions' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER ((session_id IN (SELECT session_id FROM shop_sessions)) IS NOT TRUE)
           AS orphan_rows,
       count(*) - count(session_id) AS null_key_rows
FROM shop_events
UNION ALL
SELECT 'shop_sessions', 'shop_customers',
       count(*),
       count(*) FILTER ((customer_id IN (SELECT customer_id FROM shop_customers)) IS NOT TRUE),
       count(*) - count(customer_id)
FROM shop_sessions
UNION ALL
SELECT 'shop_orders', 'shop_customers',
       count(*),
       count(*) FILTER ((customer_id IN (SELECT customer_id FROM shop_customers)) IS NOT TRUE),
       count(*) - count(customer_id)
FROM shop_orders
