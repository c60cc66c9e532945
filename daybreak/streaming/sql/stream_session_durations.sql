SELECT session_id,
       count(*) AS event_count,
       min(event_time) AS first_event,
       max(event_time) AS last_event,
       (epoch_us(last_event) - epoch_us(first_event)) / 1e6 AS duration_sec,
       coalesce(max(stage_no), 0) AS furthest_stage
FROM ${clean_events}
LEFT JOIN ${funnel_stages} ON stage = event_type
WHERE session_id IS NOT NULL
GROUP BY session_id
