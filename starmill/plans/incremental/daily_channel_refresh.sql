WITH corrections AS (
    SELECT * EXCLUDE (delivery_id, received_at)
    FROM sales_feed
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT order_datetime::DATE AS sale_date, channel,
    sum(try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)))
        AS total_net_amount,
    sum(quantity)::BIGINT AS total_quantity, count(*) AS transactions
FROM (SELECT * FROM raw_sales ANTI JOIN corrections USING (sale_id) UNION ALL SELECT * FROM corrections)
WHERE order_datetime IS NOT NULL
GROUP BY ALL
