WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
calendar AS (
    SELECT date_key, full_date AS supplied_date,
        full_date IS NOT NULL AND length(month_name) <= 20
        AND day BETWEEN 0 AND 255 AND month BETWEEN 0 AND 255 AND quarter BETWEEN 0 AND 255
        AND year BETWEEN -32768 AND 32767 AND is_weekend BETWEEN 0 AND 1 AS is_valid
    FROM ref_calendar
    QUALIFY row_number() OVER (
        PARTITION BY date_key ORDER BY full_date, day, month, month_name, quarter, year, is_weekend
    ) = 1
),
fact AS (
    SELECT sales.*
    FROM sales
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN raw_stores USING (store_id)
    WHERE order_datetime IS NOT NULL AND net IS NOT NULL
        AND (length(payment_type) > 40 OR length(channel) > 40) IS NOT TRUE
)
SELECT coalesce(supplied_date, order_datetime::DATE) AS full_date, channel,
    sum(net) AS total_net_amount, sum(quantity)::BIGINT AS total_quantity, count(*) AS transactions
FROM fact
LEFT JOIN calendar ON date_key = strftime(order_datetime, '%Y%m%d')::INTEGER
WHERE date_key IS NULL OR is_valid
GROUP BY ALL
