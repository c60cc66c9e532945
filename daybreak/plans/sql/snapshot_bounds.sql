WITH parsed AS (
    SELECT request_id,
           CASE
               WHEN regexp_full_match(run_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                   AND trim(run_date) >= '0001'
               THEN try_cast(trim(run_date) AS DATE)::TIMESTAMP
           END AS cutoff
    FROM run_requests
)
SELECT request_id,
       cutoff IS NOT NULL AS is_valid,
       cutoff::DATE::VARCHAR AS run_date,
       cutoff,
       cutoff - INTERVAL 168 HOURS AS start_7d,
       cutoff - INTERVAL 720 HOURS AS start_30d
FROM parsed
