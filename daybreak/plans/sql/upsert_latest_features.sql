SELECT * EXCLUDE (folder_date, failed_checks)
FROM ${checked_archive}
WHERE failed_checks = '' AND run_date = folder_date::VARCHAR
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY folder_date DESC) = 1
