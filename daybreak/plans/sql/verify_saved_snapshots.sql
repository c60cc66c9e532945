SELECT receipt_id, object_key,
       strlen(body) AS size_bytes,
       len(lines[2:]) AS rows_found,
       CASE
           WHEN claimed_rows <= 0 THEN 'no_rows'
           WHEN body IS NULL THEN 'not_found'
           WHEN size_bytes = 0 THEN 'empty_object'
           WHEN rows_found <> claimed_rows THEN 'count_mismatch'
           ELSE 'ok'
       END AS status
FROM export_receipts
LEFT JOIN ${object_lines} USING (object_key)
