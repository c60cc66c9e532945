SELECT *
FROM (
    VALUES
        ('shop_customers', 'signup_date'),
        ('shop_sessions', 'start_time'),
        ('shop_events', 'event_time'),
        ('shop_orders', 'order_time')
) AS shop_tables(table_name, column_name)
