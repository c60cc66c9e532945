SELECT *
FROM shop_sessions
WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
