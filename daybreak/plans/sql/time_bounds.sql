SELECT table_name, column_name,
       min(row_time) AS earliest,
       max(row_time) AS latest,
       count(seq) - count(row_time) AS invalid_rows
FROM ${time_columns}
LEFT JOIN ${row_fates} USING (table_name)
GROUP BY table_name, column_name
