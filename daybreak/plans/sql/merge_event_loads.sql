SELECT event_id, seq, session_id, event_time, event_type, product_id,
       count(*) OVER copies AS deliveries,
       max(loaded_at) OVER copies AS last_loaded_at
FROM shop_events
WHERE event_time IS NOT NULL
WINDOW copies AS (PARTITION BY event_id)
QUALIFY seq = min(seq) OVER copies
