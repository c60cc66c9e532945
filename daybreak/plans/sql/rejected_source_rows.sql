SELECT table_name, seq, row_id, reason FROM ${row_fates} WHERE reason IS NOT NULL
