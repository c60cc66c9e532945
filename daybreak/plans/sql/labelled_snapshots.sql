WITH cutoffs AS (SELECT TIMESTAMP '2025-09-01' AS t)
SELECT * FROM ${labelled_at_cutoffs}
