WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
calendar AS (
    SELECT date_key, is_weekend AS marked
    FROM ref_calendar
    QUALIFY row_number() OVER (
        PARTITION BY date_key ORDER BY full_date, day, month, month_name, quarter, year, is_weekend
    ) = 1
)
SELECT store_format,
    CASE WHEN date_key IS NULL THEN (isodow(order_datetime) >= 6)::INTEGER ELSE marked END AS is_weekend,
    hour(order_datetime)::INTEGER AS sale_hour, count(*) AS sale_rows,
    count(DISTINCT order_datetime::DATE) AS sale_days, sum(net) AS total_net_amount
FROM sales
JOIN raw_stores USING (store_id)
LEFT JOIN calendar ON date_key = strftime(order_datetime, '%Y%m%d')::INTEGER
WHERE order_datetime IS NOT NULL
GROUP BY ALL
