SELECT folder_date AS earlier_date, lead(folder_date) OVER (ORDER BY folder_date) AS later_date
FROM (SELECT DISTINCT folder_date FROM snapshot_archive)
QUALIFY later_date IS NOT NULL
