-- Each archived row with the names of the checks that it breaks.
SELECT * EXCLUDE (conversion_range, no_missing, recency_domain, unique_key, window_nesting),
       concat_ws(
           ',',
           CASE WHEN conversion_range THEN 'conversion_range' END,
           CASE WHEN no_missing THEN 'no_missing' END,
           CASE WHEN recency_domain THEN 'recency_domain' END,
           CASE WHEN unique_key THEN 'unique_key' END,
           CASE WHEN window_nesting THEN 'window_nesting' END
       ) AS failed_checks
FROM ${archive_faults}
