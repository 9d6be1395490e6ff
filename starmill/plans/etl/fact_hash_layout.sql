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
    SELECT store_sk, date_sk, quantity, net
    FROM sales
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN (SELECT store_id, row_number() OVER (ORDER BY store_id) AS store_sk FROM raw_stores) USING (store_id)
    JOIN dates ON date_key = strftime(order_datetime, '%Y%m%d')::INTEGER
)
SELECT layout, key_value, count(*) AS sale_rows, sum(quantity)::BIGINT AS total_quantity, sum(net) AS total_net_amount
FROM fact UNPIVOT (key_value FOR layout IN (store_sk, date_sk))
GROUP BY ALL
