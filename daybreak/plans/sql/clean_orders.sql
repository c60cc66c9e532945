SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(total_usd, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(total_usd AS DOUBLE))
        THEN try_cast(total_usd AS DOUBLE)
        ELSE 0
    END AS total_usd
)
FROM shop_orders
WHERE order_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
