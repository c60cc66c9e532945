SELECT *
FROM shop_events
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
