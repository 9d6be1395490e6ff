WITH orphans (key_name, key_text, key_number) AS (
    SELECT 'customer_id', customer_id, 0 FROM raw_sales ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'product_id', product_id, 0 FROM raw_sales ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'store_id', store_id, 0 FROM raw_sales ANTI JOIN raw_stores USING (store_id)
    UNION ALL
    SELECT 'date_key', date_key::VARCHAR, date_key
    FROM (SELECT strftime(order_datetime, '%Y%m%d')::INTEGER AS date_key FROM raw_sales)
    ANTI JOIN ref_calendar USING (date_key)
)
SELECT 'fk:' || key_name || '->' || key_name AS check_name, count(sale_rows) = 0 AS passed,
    count(sale_rows) AS violations, coalesce(sum(sale_rows), 0)::BIGINT AS orphan_rows,
    array_to_string((list(key_text ORDER BY key_number, key_text) FILTER (key_text IS NOT NULL))[:5], ', ')
        AS sample_keys
FROM (VALUES ('customer_id'), ('product_id'), ('store_id'), ('date_key')) AS checks (key_name)
LEFT JOIN (SELECT *, count(*) AS sale_rows FROM orphans GROUP BY ALL) USING (key_name)
GROUP BY key_name
