SELECT customer_id, sessions_cnt_7d, sessions_cnt_30d, avg_session_duration_sec_30d
FROM ${feature_snapshot}
