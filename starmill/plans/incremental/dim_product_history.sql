WITH versions AS (
    SELECT product_id, category, sub_category, unit_cost, NULL::TIMESTAMP AS valid_from
    FROM raw_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY product_name, category, sub_category, brand, unit_cost
    ) = 1
    UNION ALL
    SELECT product_id, category, sub_category, unit_cost, changed_at
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *
    FROM versions
    WHERE product_id IS NOT NULL
    QUALIFY (category, sub_category, unit_cost) IS DISTINCT FROM
        lag((category, sub_category, unit_cost)) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER timeline)::INTEGER AS version_no, category, sub_category, unit_cost,
    valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
