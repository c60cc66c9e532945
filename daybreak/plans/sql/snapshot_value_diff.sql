WITH sides AS (
    SELECT * EXCLUDE (run_date)
    FROM (
        SELECT *, true AS archived FROM snapshot_archive
        UNION ALL
        SELECT *, false FROM snapshot_rerun
    )
    WHERE customer_id IS NOT NULL AND folder_date IN (SELECT folder_date FROM snapshot_rerun)
),
copies AS (
    SELECT folder_date, customer_id,
           count(*) FILTER (archived) AS in_archive,
           count(*) FILTER (NOT archived) AS in_rerun
    FROM sides
    GROUP BY ALL
),
cells AS (
    SELECT folder_date, customer_id, column_name,
           max(x) FILTER (archived AND NOT isnan(x)) AS a,
           max(x) FILTER (NOT archived AND NOT isnan(x)) AS b
    FROM (
        UNPIVOT sides ON * EXCLUDE (folder_date, customer_id, archived)
        INTO NAME column_name VALUE x
    )
    GROUP BY ALL
)
SELECT folder_date, customer_id, 'row_count' AS column_name,
       in_archive::DOUBLE AS archive_value,
       in_rerun::DOUBLE AS rerun_value
FROM copies
WHERE in_archive <> 1 OR in_rerun <> 1
UNION ALL
SELECT cells.*
FROM cells
JOIN copies USING (folder_date, customer_id)
WHERE in_archive = 1 AND in_rerun = 1
  AND CASE
          WHEN regexp_matches(column_name, '_(conv|sec|usd)_') AND isfinite(a) AND isfinite(b)
          THEN abs(a - b) > 1e-8 AND abs(a - b) > 1e-5 * greatest(abs(a), abs(b))
          ELSE a IS DISTINCT FROM b
      END
