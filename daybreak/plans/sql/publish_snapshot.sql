-- Storing and reading back changes no value.
SELECT * FROM ${feature_snapshot}
