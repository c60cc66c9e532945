-- Every clean event of a clean session, without a cutoff.
SELECT event_id, session_id, customer_id, event_time, event_type, product_id
FROM ${clean_events}
JOIN ${clean_sessions} USING (session_id)
