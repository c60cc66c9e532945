WITH cutoffs AS (SELECT TIMESTAMP '2025-10-01' AS t),
on_time AS ${on_time_snapshot},
recomputed AS ${snapshots_at_cutoffs}
SELECT feature,
       sum(x) AS on_time_total,
       sum(y) AS final_total,
       count(*) FILTER (y - x > 1e-6) AS customers_raised,
       count(*) FILTER (x - y > 1e-6) AS customers_lowered
FROM (UNPIVOT on_time ON * EXCLUDE (customer_id, run_date) INTO NAME feature VALUE x)
JOIN (UNPIVOT recomputed ON * EXCLUDE (customer_id, run_date) INTO NAME feature VALUE y)
    USING (customer_id, feature)
GROUP BY feature
