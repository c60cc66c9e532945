WITH a AS ${training_snapshot},
b AS ${feature_snapshot},
changed AS (
    SELECT DISTINCT customer_id
    FROM (UNPIVOT a ON * EXCLUDE (customer_id, run_date) INTO NAME feature VALUE x)
    JOIN (UNPIVOT b ON * EXCLUDE (customer_id, run_date) INTO NAME feature VALUE y)
        USING (customer_id, feature)
    WHERE abs(x - y) > 1e-9 * greatest(abs(x), abs(y))
)
SELECT count(a.customer_id) AS rows_a,
       count(b.customer_id) AS rows_b,
       true AS same_columns,
       bool_and(a.customer_id IS NOT DISTINCT FROM b.customer_id) AS same_customers,
       string_agg(DISTINCT a.run_date, ',' ORDER BY a.run_date) AS labels_a,
       string_agg(DISTINCT b.run_date, ',' ORDER BY b.run_date) AS labels_b,
       (SELECT count(*) FROM changed) AS changed_customers,
       EXISTS (FROM changed) AS values_differ
FROM a FULL JOIN b ON a.customer_id = b.customer_id
