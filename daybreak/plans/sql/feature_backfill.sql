WITH cutoffs AS (SELECT DISTINCT cutoff AS t FROM ${snapshot_bounds} WHERE is_valid)
SELECT * FROM ${snapshots_at_cutoffs}
