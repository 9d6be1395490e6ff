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
),
old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM exported)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE customer_id)))
),
new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM updated)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE customer_id)))
)
SELECT customer_id, column_name, CASE WHEN old_cells.customer_id IS NULL THEN 'added' ELSE 'changed' END AS change_type,
    old_value, new_value
FROM new_cells
LEFT JOIN old_cells USING (customer_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
