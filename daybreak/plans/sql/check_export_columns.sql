SELECT object_key,
       CASE
           WHEN len(found) = 0 THEN 'empty'
           WHEN found = expected THEN 'ok'
           WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
           ELSE 'different'
       END AS status,
       len(found)::INTEGER AS field_count,
       len([x FOR x IN expected IF NOT list_contains(found, x)])::INTEGER AS missing_names,
       len([x FOR x IN found IF NOT list_contains(expected, x)])::INTEGER AS unexpected_fields
FROM ${object_lines}
WHERE is_export
