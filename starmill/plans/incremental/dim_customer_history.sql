WITH exported AS (
    SELECT *
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY first_name, last_name, email, city, state, loyalty_tier, signup_date
    ) = 1
),
versions AS (
    SELECT customer_id, city, state, loyalty_tier, NULL::TIMESTAMP AS valid_from FROM exported
    UNION ALL
    SELECT customer_id, city, state, loyalty_tier, changed_at
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *
    FROM versions
    QUALIFY [city, state, loyalty_tier] IS DISTINCT FROM
        lag([city, state, loyalty_tier]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER timeline)::INTEGER AS version_no, city, state, loyalty_tier,
    valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
