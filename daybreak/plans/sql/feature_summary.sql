-- Ties go to the even cent. That is decided on decimals, since a double rarely holds a tie exactly.
WITH built AS ${feature_snapshot},
measured AS (
    SELECT column_name,
           count(*) AS value_count,
           avg(x) AS mean_value,
           stddev_samp(x) AS std_value,
           min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25,
           quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value
    FROM (UNPIVOT built ON * EXCLUDE (run_date) INTO NAME column_name VALUE x)
    GROUP BY column_name
),
decimals AS (
    SELECT column_name, value_count, COLUMNS('_value$|^p')::VARCHAR::DECIMAL(34, 14) FROM measured
)
SELECT column_name, value_count,
       CASE
           WHEN abs(COLUMNS('_value$|^p')) % 0.02 = 0.005 THEN trunc(COLUMNS('_value$|^p'), 2)
           ELSE round(COLUMNS('_value$|^p'), 2)
       END::DOUBLE
FROM decimals
