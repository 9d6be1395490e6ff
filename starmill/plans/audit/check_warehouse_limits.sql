WITH fact AS (
    SELECT raw_sales.*, quantity::DECIMAL(20, 0) * unit_price AS gross
    FROM raw_sales
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN raw_stores USING (store_id)
    WHERE order_datetime IS NOT NULL
),
verdicts (table_name, verdict) AS (
    SELECT 'dim_customer', unnest([
        ('customer_code', 'not_null', customer_id IS NULL), ('customer_code', 'max_length', length(customer_id) > 10),
        ('full_name', 'not_null', first_name IS NULL OR last_name IS NULL),
        ('full_name', 'max_length', length(first_name || ' ' || last_name) > 120),
        ('email', 'max_length', length(email) > 150), ('city', 'max_length', length(city) > 60),
        ('state', 'max_length', length(state) > 2), ('loyalty_tier', 'max_length', length(loyalty_tier) > 20)
    ])
    FROM raw_customers
    UNION ALL
    SELECT 'dim_product', unnest([
        ('product_code', 'not_null', product_id IS NULL), ('product_code', 'max_length', length(product_id) > 10),
        ('product_name', 'not_null', product_name IS NULL), ('product_name', 'max_length', length(product_name) > 120),
        ('category', 'max_length', length(category) > 60), ('sub_category', 'max_length', length(sub_category) > 60),
        ('brand', 'max_length', length(brand) > 60)
    ])
    FROM raw_products
    UNION ALL
    SELECT 'dim_store', unnest([
        ('store_code', 'not_null', store_id IS NULL), ('store_code', 'max_length', length(store_id) > 10),
        ('store_name', 'not_null', store_name IS NULL), ('store_name', 'max_length', length(store_name) > 120),
        ('city', 'max_length', length(city) > 60), ('state', 'max_length', length(state) > 2),
        ('region', 'max_length', length(region) > 30), ('store_format', 'max_length', length(store_format) > 40)
    ])
    FROM raw_stores
    UNION ALL
    SELECT 'fact_sales', unnest([
        ('quantity', 'not_null', quantity IS NULL), ('unit_price', 'not_null', unit_price IS NULL),
        ('discount', 'not_null', discount IS NULL),
        ('gross_amount', 'range', abs(gross) >= 10000000000),
        ('net_amount', 'range', abs(gross - discount) >= 10000000000),
        ('payment_type', 'max_length', length(payment_type) > 40), ('channel', 'max_length', length(channel) > 40)
    ])
    FROM fact
)
SELECT table_name, verdict[1] AS column_name, verdict[2] AS rule_name, count(*) AS violations
FROM verdicts
WHERE verdict[3]
GROUP BY ALL
