WITH headers AS (
    SELECT object_key[10:19] AS folder,
           count(*) FILTER (found = expected) AS files_accepted,
           count(*) FILTER (found <> expected) AS files_refused
    FROM ${object_lines}
    WHERE is_export
    GROUP BY ALL
),
data_lines AS (
    SELECT object_key[10:19] AS folder,
           count(*) FILTER (accepted) AS good,
           count(*) FILTER (NOT accepted) AS bad
    FROM ${export_data_lines}
    GROUP BY ALL
),
kept AS (
    SELECT folder, count(*) AS written, sum(orders_sum_usd_30d) AS usd
    FROM (
        SELECT DISTINCT object_key[10:19] AS folder, * EXCLUDE (object_key)
        FROM ${read_snapshot_csv}
    )
    GROUP BY ALL
)
SELECT folder AS run_date, files_accepted, files_refused,
       coalesce(bad, 0) AS lines_refused,
       coalesce(good - written, 0) AS repeats_dropped,
       coalesce(written, 0) AS rows_written,
       coalesce(usd, 0) AS spend_usd
FROM headers
LEFT JOIN data_lines USING (folder)
LEFT JOIN kept USING (folder)
