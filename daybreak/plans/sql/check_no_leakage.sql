WITH fates AS ${row_fates},
staged AS (
    SELECT table_name, 'clean' AS stage, row_time
    FROM fates
    WHERE reason IS DISTINCT FROM 'duplicate'
    UNION ALL
    SELECT table_name, 'prepared', row_time FROM fates WHERE reason IS NULL
)
SELECT table_name, stage,
       count(row_time) AS rows_checked,
       count(*) FILTER (row_time >= TIMESTAMP '2025-10-01') AS violations,
       max(row_time) AS latest_time,
       violations = 0 AS passed
FROM (SELECT table_name, unnest(['clean', 'prepared']) AS stage FROM ${time_columns})
LEFT JOIN staged USING (table_name, stage)
WHERE table_name <> 'shop_customers'
GROUP BY table_name, stage
