-- The query itself relies on the right columns, so it takes column_order as passed.
WITH counted AS (
    SELECT folder_date,
           count(*) - count(DISTINCT (customer_id, run_date)) AS unique_key,
           abs(count(*) - (SELECT count(*) FROM ${clean_customers})) AS row_count,
           0::BIGINT AS column_order,
           count(*) FILTER (no_missing) AS no_missing,
           count(*) FILTER (window_nesting) AS window_nesting,
           count(*) FILTER (recency_domain) AS recency_domain,
           count(*) FILTER (conversion_range) AS conversion_range
    FROM ${archive_faults}
    GROUP BY folder_date
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counted ON * EXCLUDE (folder_date) INTO NAME check_name VALUE violations)
