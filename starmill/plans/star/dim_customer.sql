SELECT row_number() OVER (
        ORDER BY customer_code, full_name, email, city, state, loyalty_tier, signup_date
    ) AS customer_sk, *
FROM (
    SELECT customer_id AS customer_code, first_name || ' ' || last_name AS full_name,
        email, city, state, loyalty_tier, signup_date
    FROM raw_customers
)
