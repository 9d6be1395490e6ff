WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
calendar AS (
    SELECT *
    FROM ref_calendar
    QUALIFY row_number() OVER (
        PARTITION BY date_key ORDER BY full_date, day, month, month_name, quarter, year, is_weekend
    ) = 1
),
offered (table_name, is_valid) AS (
    SELECT 'dim_customer',
        length(customer_id) <= 10 AND length(first_name || ' ' || last_name) <= 120
        AND (length(email) > 150 OR length(city) > 60 OR length(state) > 2 OR length(loyalty_tier) > 20) IS NOT TRUE
    FROM raw_customers
    UNION ALL
    SELECT 'dim_product',
        length(product_id) <= 10 AND length(product_name) <= 120
        AND (length(category) > 60 OR length(sub_category) > 60 OR length(brand) > 60) IS NOT TRUE
    FROM raw_products
    UNION ALL
    SELECT 'dim_store',
        length(store_id) <= 10 AND length(store_name) <= 120
        AND (length(city) > 60 OR length(state) > 2 OR length(region) > 30 OR length(store_format) > 40) IS NOT TRUE
    FROM raw_stores
    UNION ALL
    SELECT 'dim_date',
        date_key IS NOT NULL AND full_date IS NOT NULL AND length(month_name) <= 20
        AND day BETWEEN 0 AND 255 AND month BETWEEN 0 AND 255 AND quarter BETWEEN 0 AND 255
        AND year BETWEEN -32768 AND 32767 AND is_weekend BETWEEN 0 AND 1
    FROM calendar
    UNION ALL
    SELECT 'dim_date', true
    FROM (
        SELECT strftime(order_datetime, '%Y%m%d')::INTEGER FROM raw_sales WHERE order_datetime IS NOT NULL
        EXCEPT
        SELECT date_key FROM calendar
    )
    UNION ALL
    SELECT 'fact_sales', net IS NOT NULL AND (length(payment_type) > 40 OR length(channel) > 40) IS NOT TRUE
    FROM sales
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN raw_stores USING (store_id)
    WHERE order_datetime IS NOT NULL
)
SELECT table_name, count(*) FILTER (is_valid) AS loaded_rows,
    count(offered.table_name) FILTER (is_valid IS NOT TRUE) AS rejected_rows
FROM (VALUES ('dim_customer'), ('dim_product'), ('dim_store'), ('dim_date'), ('fact_sales')) AS star (table_name)
LEFT JOIN offered USING (table_name)
GROUP BY table_name
