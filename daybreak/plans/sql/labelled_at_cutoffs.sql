-- The snapshot for each row of cutoffs(t), with whether the customer ordered in the week after it.
SELECT *,
       EXISTS (
           FROM ${clean_orders} AS placed
           WHERE placed.customer_id = dated.customer_id
             AND order_time >= run_date::TIMESTAMP
             AND order_time < run_date::TIMESTAMP + INTERVAL 168 HOURS
       ) AS bought
FROM ${snapshots_at_cutoffs} AS dated
