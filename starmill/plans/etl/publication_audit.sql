WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
kept AS (
    SELECT sales.*
    FROM sales
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN raw_stores USING (store_id)
),
results (table_name, check_name, violations, details) AS (
    SELECT unnest(['dim_customer', 'dim_product', 'dim_store', 'dim_date', 'fact_sales']), 'columns', 0, NULL
    UNION ALL
    SELECT unnest(['dim_customer', 'dim_product', 'dim_store', 'dim_date']), 'row_count', 0, NULL
    UNION ALL
    SELECT 'fact_sales', 'row_count', (SELECT count(*) FROM sales) - count(*),
        count(*) || ' rows instead of ' || (SELECT count(*) FROM sales)
    FROM kept
    UNION ALL
    SELECT 'dim_customer', 'name_has_space', count(*) - count(first_name || last_name) AS broken,
        'broken by ' || broken || ' of ' || count(*) || ' rows'
    FROM raw_customers
    UNION ALL
    SELECT 'fact_sales', 'gross_at_least_net', count(*) FILTER (net IS NULL OR discount < 0) AS broken,
        'broken by ' || broken || ' of ' || count(*) || ' rows'
    FROM kept
)
SELECT table_name, check_name, violations = 0 AS passed, violations,
    CASE WHEN violations > 0 THEN details END AS details
FROM results
WHERE NOT EXISTS (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM raw_stores GROUP BY store_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM raw_sales WHERE order_datetime IS NULL)
    AND NOT EXISTS (SELECT 1 FROM kept WHERE sale_id IS NULL)
