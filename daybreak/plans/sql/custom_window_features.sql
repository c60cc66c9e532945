WITH periods AS (SELECT TIMESTAMP '2025-10-01' AS t, unnest([1, 14, 90, 365]) AS days)
SELECT * EXCLUDE (t, days_since_last_purchase) RENAME (days AS window_days)
FROM ${window_measures}
