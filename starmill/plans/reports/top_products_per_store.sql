WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
)
SELECT store_id, date_trunc('month', order_datetime)::DATE AS month_start,
    (row_number() OVER (PARTITION BY store_id, month_start ORDER BY sum(net) DESC, product_id))::INTEGER AS place,
    product_id, sum(quantity)::BIGINT AS total_quantity, sum(net) AS total_net_amount
FROM sales
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND order_datetime IS NOT NULL AND net IS NOT NULL
GROUP BY store_id, month_start, product_id
QUALIFY place <= 5
