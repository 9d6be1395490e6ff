WITH checks (table_name, check_name, copies) AS (
    SELECT 'raw_sales', 'unique:sale_id', ARRAY(SELECT count(*) FROM raw_sales GROUP BY sale_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_sales', 'unique:order_datetime, store_id, product_id, customer_id', ARRAY(
        SELECT count(*) FROM raw_sales GROUP BY order_datetime, store_id, product_id, customer_id HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'sales_feed', 'unique:delivery_id',
        ARRAY(SELECT count(*) FROM sales_feed GROUP BY delivery_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_customers', 'unique:customer_id',
        ARRAY(SELECT count(*) FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_customers', 'unique:email', ARRAY(SELECT count(*) FROM raw_customers GROUP BY email HAVING count(*) > 1)
)
SELECT table_name, check_name, len(copies) = 0 AS passed,
    coalesce(list_sum(copies) - len(copies), 0)::BIGINT AS violations, len(copies) AS repeated_keys
FROM checks
