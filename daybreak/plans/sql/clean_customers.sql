SELECT seq, customer_id, signup_time AS signup_date, nickname, loaded_at
FROM ${parsed_customers}
WHERE signup_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
