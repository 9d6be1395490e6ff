WITH counts AS (
    SELECT 'raw_sales' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1" FROM raw_sales
    UNION ALL BY NAME
    SELECT 'sales_feed' AS table_name, count(*) - count(COLUMNS('(.*)')) AS "\1" FROM sales_feed
),
checks AS (
    SELECT 'not_null:' || array_to_string(names, ', ') AS check_name,
        unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (
        VALUES (['sale_id']), (['order_datetime']),
            (['store_id', 'product_id', 'customer_id']), (['quantity', 'unit_price', 'discount'])
    ) AS lists (names)
)
SELECT table_name, check_name, sum(null_rows) = 0 AS passed, sum(null_rows)::BIGINT AS violations,
    string_agg(column_name || '=' || null_rows, ', ' ORDER BY column_no) FILTER (null_rows > 0) AS details
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE null_rows)
JOIN checks USING (column_name)
GROUP BY table_name, check_name
