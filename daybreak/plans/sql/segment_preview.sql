WITH built AS ${feature_snapshot}
(SELECT 'active' AS segment, * FROM built WHERE orders_cnt_30d > 0 ORDER BY customer_id LIMIT 5)
UNION ALL
(SELECT 'inactive', * FROM built WHERE sessions_cnt_30d = 0 ORDER BY customer_id LIMIT 5)
