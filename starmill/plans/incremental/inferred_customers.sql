WITH codes AS (
    SELECT DISTINCT customer_id, 'master' AS origin FROM raw_customers
    UNION ALL SELECT DISTINCT customer_id, 'inferred' FROM raw_sales ANTI JOIN raw_customers USING (customer_id)
),
members (customer_sk, customer_code, origin) AS (
    SELECT row_number() OVER (ORDER BY origin = 'inferred', customer_id), * FROM codes WHERE customer_id IS NOT NULL
    UNION ALL SELECT 0, NULL, 'unknown'
)
SELECT members.*, coalesce(sale_rows, 0) AS sale_rows, first_sale
FROM members
LEFT JOIN (SELECT customer_id, count(*) AS sale_rows, min(order_datetime) AS first_sale FROM raw_sales GROUP BY ALL)
    ON customer_id IS NOT DISTINCT FROM customer_code
