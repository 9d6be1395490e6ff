WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
fact AS (
    SELECT sales.*
    FROM sales
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN raw_stores USING (store_id)
    WHERE order_datetime IS NOT NULL
)
SELECT year(order_datetime)::INTEGER AS sale_year, month(order_datetime)::INTEGER AS sale_month,
    count(*) AS sale_rows, min(order_datetime) AS first_sale, max(order_datetime) AS last_sale,
    sum(quantity)::BIGINT AS total_quantity, sum(net) AS total_net_amount
FROM fact
GROUP BY ALL
