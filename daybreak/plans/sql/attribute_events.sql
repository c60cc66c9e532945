SELECT * FROM ${attributed_events} WHERE event_time < TIMESTAMP '2025-10-01'
