WITH cells AS (
    SELECT 'raw_sales' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
histogram AS (
    SELECT table_name, column_name, cell, count(*) AS copies,
        CASE WHEN column_name IN ('quantity', 'unit_price', 'discount') THEN cell::DECIMAL(12, 2) END AS number,
        CASE WHEN column_name = 'order_datetime' THEN left(cell, 19) ELSE cell END AS shown
    FROM cells
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
    any_value(shown ORDER BY number, cell) AS min_value,
    any_value(shown ORDER BY number DESC, cell DESC) AS max_value,
    any_value(shown ORDER BY copies DESC, number, cell) AS top_value,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count
FROM information_schema.columns
LEFT JOIN histogram USING (table_name, column_name)
WHERE table_name IN ('raw_sales', 'raw_customers')
GROUP BY table_name, column_name
