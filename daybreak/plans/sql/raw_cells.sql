-- One row per cell of the raw tables, with its value as text.
WITH as_text AS (
    SELECT 'shop_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_sessions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_sessions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT *,
       column_name IN (
           'signup_date', 'nickname', 'device', 'event_type',
           'payment', 'referrer', 'total_usd', 'note'
       ) AS is_text
FROM as_text
