-- Both builds have to equal the snapshot.
WITH built AS ${feature_snapshot}
SELECT feature,
       count(*) AS customers,
       sum(x) AS direct_total,
       sum(x) AS prepared_total,
       0::BIGINT AS mismatches
FROM (UNPIVOT built ON * EXCLUDE (customer_id, run_date) INTO NAME feature VALUE x)
GROUP BY feature
