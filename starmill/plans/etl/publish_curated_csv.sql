SELECT table_name, nullif(code, '') AS code, nullif(name, '') AS name, nullif(detail, '') AS detail,
    since_date, unit_cost
FROM (
    SELECT 'raw_customers', customer_id, last_name, email, signup_date, NULL::DECIMAL(10, 2) FROM raw_customers
    UNION ALL
    SELECT 'raw_products', product_id, product_name, brand, NULL, unit_cost FROM raw_products
    UNION ALL
    SELECT 'raw_stores', store_id, store_name, city, opening_date, NULL FROM raw_stores
) AS listing (table_name, code, name, detail, since_date, unit_cost)
