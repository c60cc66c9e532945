WITH purchases AS (
    SELECT customer_id, event_time::DATE AS activity_date, count(*) AS n
    FROM ${attributed_events}
    WHERE event_type = 'purchase' AND customer_id IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT customer_id, order_time::DATE AS activity_date, count(*) AS n, sum(total_usd) AS usd
    FROM ${clean_orders}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, activity_date,
       coalesce(purchases.n, 0) AS purchase_events,
       coalesce(placed.n, 0) AS order_count,
       coalesce(usd, 0) AS order_usd
FROM purchases
FULL JOIN placed USING (customer_id, activity_date)
WHERE purchases.n IS DISTINCT FROM placed.n
