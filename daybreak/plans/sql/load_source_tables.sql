SELECT table_name,
       count(*) FILTER (column_name = 'seq') AS row_count,
       count(DISTINCT column_name)::INTEGER AS column_count,
       count(*) - count(cell) AS null_cells,
       coalesce(sum(strlen(cell)) FILTER (is_text), 0)::BIGINT AS text_bytes,
       (max(cell) FILTER (column_name = 'loaded_at'))::TIMESTAMP AS last_loaded_at
FROM ${raw_cells}
GROUP BY table_name
