WITH exported AS (
    SELECT *
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY first_name, last_name, email, city, state, loyalty_tier, signup_date
    ) = 1
),
updated AS (
    SELECT * EXCLUDE (update_id, changed_at)
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY customer_id NOT IN (SELECT customer_id FROM exported), customer_id) AS customer_sk,
    customer_id AS customer_code, first_name || ' ' || last_name AS full_name,
    email, city, state, loyalty_tier, signup_date
FROM (SELECT * FROM exported ANTI JOIN updated USING (customer_id) UNION ALL SELECT * FROM updated)
