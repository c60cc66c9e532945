WITH paired AS (
    SELECT earlier_date, later_date, feature, x,
           CASE WHEN folder_date = earlier_date THEN x END AS earlier,
           CASE WHEN folder_date = later_date THEN x END AS later
    FROM ${consecutive_dates}
    JOIN ${archive_values} ON folder_date IN (earlier_date, later_date)
),
shares AS (
    SELECT *,
           count(earlier) OVER up_to / nullif(count(earlier) OVER whole, 0)
           - count(later) OVER up_to / nullif(count(later) OVER whole, 0) AS gap
    FROM paired
    WINDOW whole AS (PARTITION BY earlier_date, feature),
           up_to AS (PARTITION BY earlier_date, feature ORDER BY x)
)
SELECT earlier_date, later_date, feature,
       count(earlier) AS earlier_count,
       count(later) AS later_count,
       avg(earlier) AS earlier_mean,
       avg(later) AS later_mean,
       max(abs(gap)) AS max_gap
FROM shares
GROUP BY ALL
