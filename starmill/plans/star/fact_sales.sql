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
fact AS (
    SELECT sale_id, date_sk, store_sk, product_sk, customer_sk, order_datetime, quantity, unit_price, discount,
        try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) AS gross_amount, net AS net_amount,
        payment_type, channel
    FROM sales
    JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk FROM raw_customers)
        USING (customer_id)
    JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_sk FROM raw_products) USING (product_id)
    JOIN (SELECT store_id, row_number() OVER (ORDER BY store_id) AS store_sk FROM raw_stores) USING (store_id)
    JOIN dates ON date_key = strftime(order_datetime, '%Y%m%d')::INTEGER
)
SELECT row_number() OVER (
        ORDER BY sale_id, date_sk, store_sk, product_sk, customer_sk, order_datetime,
            quantity, unit_price, discount, payment_type, channel
    ) AS sale_sk, *
FROM fact
