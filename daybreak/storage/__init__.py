"""Output storage for date-partitioned snapshots and keyed tables."""
