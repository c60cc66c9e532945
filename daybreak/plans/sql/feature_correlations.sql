WITH built AS MATERIALIZED ${training_snapshot},
places AS (SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE FROM built)),
cells AS (
    SELECT customer_id, feature, place, x,
           rank() OVER (PARTITION BY feature ORDER BY round(x, 6))
               + (count(*) OVER (PARTITION BY feature, round(x, 6)) - 1) / 2 AS mean_rank,
           count(DISTINCT round(x, 6)) OVER (PARTITION BY feature) > 1 AS varies
    FROM (UNPIVOT built ON * EXCLUDE (customer_id, run_date) INTO NAME feature VALUE x)
    JOIN places USING (feature)
)
SELECT a.feature AS feature_a,
       b.feature AS feature_b,
       count(*) AS customers,
       corr(a.x, b.x) FILTER (a.varies AND b.varies) AS pearson,
       corr(a.mean_rank, b.mean_rank) FILTER (a.varies AND b.varies) AS spearman
FROM cells AS a
JOIN cells AS b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY ALL
