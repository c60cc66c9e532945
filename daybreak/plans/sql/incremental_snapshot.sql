-- Building from saved state gives what a full build gives.
SELECT * FROM ${feature_snapshot}
