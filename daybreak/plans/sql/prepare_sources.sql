SELECT table_name,
       count(seq) AS raw_rows,
       count(row_time) AS valid_time_rows,
       count(row_time) FILTER (reason IS DISTINCT FROM 'duplicate') AS clean_rows,
       count(seq) FILTER (reason IS NULL OR reason = 'after_cutoff') AS attributed_rows,
       count(seq) FILTER (reason IS NULL) AS prepared_rows,
       max(row_time) FILTER (reason IS NULL) AS latest_time
FROM ${time_columns}
LEFT JOIN ${row_fates} USING (table_name)
GROUP BY table_name
