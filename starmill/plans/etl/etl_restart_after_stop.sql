WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
kept AS (
    SELECT sales.*
    FROM sales
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN raw_stores USING (store_id)
)
SELECT store_id AS store_code, strftime(order_datetime, '%Y%m%d')::INTEGER AS date_key,
    count(*) AS sale_rows, sum(net) AS total_net_amount
FROM kept
WHERE NOT EXISTS (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM raw_stores GROUP BY store_id HAVING count(*) > 1)
    AND NOT EXISTS (SELECT 1 FROM raw_sales WHERE order_datetime IS NULL)
    AND NOT EXISTS (SELECT 1 FROM kept WHERE sale_id IS NULL)
GROUP BY ALL
