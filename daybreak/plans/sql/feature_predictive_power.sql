WITH cutoffs AS (SELECT unnest([TIMESTAMP '2025-09-01', TIMESTAMP '2025-10-01']) AS t),
labelled AS ${labelled_at_cutoffs},
ranked AS (
    SELECT run_date, feature, bought,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM (UNPIVOT labelled ON * EXCLUDE (customer_id, run_date, bought) INTO NAME feature VALUE x)
    WINDOW by_value AS (PARTITION BY run_date, feature ORDER BY round(x, 4))
)
SELECT run_date, feature,
       count(*) FILTER (bought) AS buyers,
       count(*) FILTER (NOT bought) AS non_buyers,
       (sum(mean_rank) FILTER (bought) - buyers * (buyers + 1) / 2)
           / nullif(buyers * non_buyers, 0) AS auc
FROM ranked
GROUP BY run_date, feature
