WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
)
SELECT order_datetime::DATE AS sale_date, channel,
    sum(net) AS total_net_amount, sum(quantity)::BIGINT AS total_quantity, count(*) AS transactions
FROM sales
WHERE order_datetime IS NOT NULL
GROUP BY ALL
