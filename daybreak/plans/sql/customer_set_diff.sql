WITH pairs AS ${consecutive_dates},
members AS (SELECT folder_date, customer_id FROM snapshot_archive WHERE customer_id IS NOT NULL),
earlier AS (SELECT pairs.*, customer_id FROM pairs JOIN members ON folder_date = earlier_date),
later AS (SELECT pairs.*, customer_id FROM pairs JOIN members ON folder_date = later_date)
SELECT *, 'removed' AS difference FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
