SELECT table_name, column_name,
       CASE
           WHEN is_text THEN 'string'
           WHEN suffix(column_name, '_id') THEN 'bigint'
           ELSE 'timestamp'
       END AS data_type,
       count(*) AS row_count,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS column_count,
       count(*) - count(cell) AS null_count,
       CASE WHEN suffix(column_name, '_id') THEN count(DISTINCT cell) END AS distinct_count,
       CASE
           WHEN table_name = 'shop_' || replace(column_name, '_id', 's')
           THEN count(*) - count(DISTINCT cell)
       END AS duplicate_rows
FROM ${raw_cells}
GROUP BY table_name, column_name, is_text
QUALIFY regexp_matches(column_name, '_(id|date|time|type|usd)$')
