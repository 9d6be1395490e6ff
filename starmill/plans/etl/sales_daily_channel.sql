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
SELECT CASE WHEN date_key IS NULL THEN order_datetime::DATE ELSE supplied_date END AS full_date, channel,
    sum(net) AS total_net_amount, sum(quantity)::BIGINT AS total_quantity, count(*) AS transactions
FROM fact
LEFT JOIN (SELECT date_key, min(full_date) AS supplied_date FROM ref_calendar GROUP BY date_key)
    ON date_key = strftime(order_datetime, '%Y%m%d')::INTEGER
GROUP BY ALL
