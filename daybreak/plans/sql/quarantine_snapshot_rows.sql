SELECT * FROM ${checked_archive} WHERE failed_checks <> ''
