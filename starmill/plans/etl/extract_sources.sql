WITH cells AS (
    SELECT 'raw_sales' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_stores', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_stores) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ref_calendar', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ref_calendar) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(nullif(cell, '')) AS null_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS total_chars
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('raw_sales', 'raw_customers', 'raw_products', 'raw_stores', 'ref_calendar')
GROUP BY table_name, column_name, data_type
