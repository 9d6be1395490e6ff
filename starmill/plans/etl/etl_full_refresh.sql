WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
dates AS (
    SELECT date_key, row_number() OVER (ORDER BY date_key) AS date_sk
    FROM (
        SELECT date_key FROM ref_calendar
        UNION
        SELECT strftime(order_datetime, '%Y%m%d')::INTEGER FROM raw_sales WHERE order_datetime IS NOT NULL
    )
),
customers AS (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_sk
    FROM (SELECT nullif(customer_id, '') AS customer_id FROM raw_customers)
),
products AS (
    SELECT *, row_number() OVER (ORDER BY product_id) AS product_sk
    FROM (SELECT nullif(product_id, '') AS product_id FROM raw_products)
),
stores AS (
    SELECT *, row_number() OVER (ORDER BY store_id) AS store_sk
    FROM (SELECT nullif(store_id, '') AS store_id FROM raw_stores)
),
kept AS (
    SELECT nullif(sale_id, '') AS sale_id, date_sk, store_sk, product_sk, customer_sk, order_datetime,
        quantity, unit_price, discount,
        try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) AS gross_amount, net AS net_amount,
        nullif(payment_type, '') AS payment_type, nullif(channel, '') AS channel
    FROM sales
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    JOIN stores USING (store_id)
    JOIN dates ON date_key = strftime(order_datetime, '%Y%m%d')::INTEGER
)
SELECT row_number() OVER (
        ORDER BY sale_id, date_sk, store_sk, product_sk, customer_sk, order_datetime,
            quantity, unit_price, discount, payment_type, channel
    ) AS sale_sk, *
FROM kept
WHERE NOT EXISTS (SELECT 1 FROM customers GROUP BY customer_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM products GROUP BY product_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM stores GROUP BY store_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM raw_sales WHERE order_datetime IS NULL)
    AND NOT EXISTS (SELECT 1 FROM kept WHERE sale_id IS NULL)
