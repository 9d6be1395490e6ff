WITH sales AS (
    SELECT * FROM (FROM raw_sales UNION ALL BY NAME FROM sales_feed)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY received_at DESC NULLS LAST, delivery_id DESC,
        order_datetime, store_id, product_id, customer_id, quantity, unit_price, discount, payment_type, channel
    ) = 1
),
customers AS (
    SELECT * FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC,
        first_name, last_name, email, city, state, loyalty_tier, signup_date
    ) = 1
),
products AS (
    SELECT * FROM (FROM raw_products UNION ALL BY NAME FROM product_updates)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST, update_id DESC,
        product_name, category, sub_category, brand, unit_cost
    ) = 1
),
stores AS (
    SELECT * FROM raw_stores
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY store_name, city, state, region, store_format, opening_date
    ) = 1
)
SELECT row_number() OVER (ORDER BY sale_id) AS sale_sk, sale_id,
    strftime(order_datetime, '%Y%m%d')::INTEGER AS date_key, store_sk, product_sk, customer_sk, order_datetime, quantity,
    try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net_amount,
    channel, loyalty_tier, unit_cost, region
FROM sales
JOIN (SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_sk FROM customers) USING (customer_id)
JOIN (SELECT *, row_number() OVER (ORDER BY product_id) AS product_sk FROM products) USING (product_id)
JOIN (SELECT *, row_number() OVER (ORDER BY store_id) AS store_sk FROM stores) USING (store_id)
WHERE order_datetime IS NOT NULL
