WITH customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk
    FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
),
products AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_sk
    FROM (SELECT DISTINCT product_id FROM raw_products WHERE product_id IS NOT NULL)
),
stores AS (
    SELECT store_id, row_number() OVER (ORDER BY store_id) AS store_sk
    FROM (SELECT DISTINCT store_id FROM raw_stores WHERE store_id IS NOT NULL)
),
loadable AS (
    SELECT *
    FROM (SELECT * FROM raw_sales UNION ALL BY NAME SELECT * FROM sales_feed)
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    JOIN stores USING (store_id)
    WHERE sale_id IS NOT NULL AND order_datetime IS NOT NULL
),
stored AS (SELECT * FROM loadable WHERE delivery_id IS NULL),
appended AS (
    SELECT *
    FROM loadable
    ANTI JOIN stored USING (sale_id)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY delivery_id) = 1
)
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY delivery_id) AS sale_sk, sale_id,
    strftime(order_datetime, '%Y%m%d')::INTEGER AS date_key, store_sk, product_sk, customer_sk, quantity,
    try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2))
        AS net_amount
FROM appended
