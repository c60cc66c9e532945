-- The snapshot for the single row of cutoffs(t), from the activity that had arrived by then.
WITH arrived_sessions AS (SELECT * FROM shop_sessions WHERE loaded_at < (SELECT t FROM cutoffs)),
arrived_events AS (SELECT * FROM shop_events WHERE loaded_at < (SELECT t FROM cutoffs)),
arrived_orders AS (SELECT * FROM shop_orders WHERE loaded_at < (SELECT t FROM cutoffs))
SELECT * FROM (
    WITH shop_sessions AS (SELECT * FROM arrived_sessions),
    shop_events AS (SELECT * FROM arrived_events),
    shop_orders AS (SELECT * FROM arrived_orders)
    SELECT * FROM ${snapshots_at_cutoffs}
)
