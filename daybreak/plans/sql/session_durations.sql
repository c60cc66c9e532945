SELECT session_id, customer_id, start_time,
       count(event_id) AS event_count,
       coalesce(epoch_us(max(event_time)) - epoch_us(min(event_time)), 0) / 1e6 AS duration_sec
FROM ${clean_sessions}
LEFT JOIN (SELECT * FROM ${clean_events} WHERE event_time < TIMESTAMP '2025-10-01')
    USING (session_id)
WHERE start_time < TIMESTAMP '2025-10-01'
GROUP BY ALL
