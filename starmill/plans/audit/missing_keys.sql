WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
orphans AS (
    SELECT 'customer' AS dimension, customer_id AS missing_key, * FROM sales ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'product', product_id, * FROM sales ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'store', store_id, * FROM sales ANTI JOIN raw_stores USING (store_id)
)
SELECT dimension, missing_key, count(*) AS sale_rows,
    min(order_datetime) AS first_sale, max(order_datetime) AS last_sale, sum(net) AS total_net_amount
FROM orphans
GROUP BY ALL
