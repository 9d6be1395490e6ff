WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
products AS (
    SELECT customer_id, product_id AS top_product_id
    FROM raw_sales
    WHERE product_id IS NOT NULL
    GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) = 1
),
stores AS (
    SELECT customer_id, store_id AS top_store_id
    FROM raw_sales
    WHERE store_id IS NOT NULL
    GROUP BY customer_id, store_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1
)
SELECT customer_id, count(sales.customer_id) AS sale_rows, count(DISTINCT order_datetime::DATE) AS sale_days,
    min(order_datetime) AS first_sale, max(order_datetime) AS last_sale, top_product_id, top_store_id,
    sum(net) AS total_net_amount
FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
LEFT JOIN sales USING (customer_id)
LEFT JOIN products USING (customer_id)
LEFT JOIN stores USING (customer_id)
GROUP BY ALL
