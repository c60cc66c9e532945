-- One row per archived feature cell; x is null unless the value is finite.
SELECT folder_date, feature, CASE WHEN isfinite(cell) THEN cell END AS x
FROM snapshot_archive
UNPIVOT INCLUDE NULLS (
    cell FOR feature IN (COLUMNS(* EXCLUDE (folder_date, customer_id, run_date)))
)
