SELECT stage_no, stage, event_count, unique_sessions,
       event_count / lag(event_count) OVER (ORDER BY stage_no) AS conv_vs_prev
FROM ${funnel_stages}
LEFT JOIN (
    SELECT event_type AS stage,
           count(*) AS event_count,
           count(DISTINCT session_id) AS unique_sessions
    FROM shop_events
    GROUP BY event_type
) USING (stage)
