-- The fields of each data line of the exports that have the right header, and whether they all fit.
WITH split AS (
    SELECT object_key, expected, string_split(unnest(lines[2:]), ',') AS fields
    FROM ${object_lines}
    WHERE is_export AND found = expected
)
SELECT object_key,
       [nullif(field, '') FOR field IN fields] AS cells,
       len(fields) = 19 AND list_bool_and([
           field = '' OR CASE
               WHEN expected[place] = 'run_date' THEN true
               WHEN regexp_matches(expected[place], '_(conv|sec|usd)_') THEN
                   regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(field AS DOUBLE)) IS TRUE
               ELSE
                   regexp_full_match(field, '[+-]?[0-9]+')
                   AND try_cast(field AS BIGINT) IS NOT NULL
           END
           FOR field, place IN fields
       ]) AS accepted
FROM split
