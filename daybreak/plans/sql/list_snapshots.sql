SELECT split_part(object_key[10:], '/', 1) AS run_date,
       count(*) AS file_count,
       sum(strlen(body))::BIGINT AS total_bytes,
       count(*) FILTER (body = '') AS empty_files
FROM export_files
WHERE starts_with(object_key, 'run_date=')
GROUP BY ALL
