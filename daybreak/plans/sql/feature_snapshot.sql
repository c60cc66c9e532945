WITH cutoffs AS (SELECT TIMESTAMP '2025-10-01' AS t)
SELECT * FROM ${snapshots_at_cutoffs}
