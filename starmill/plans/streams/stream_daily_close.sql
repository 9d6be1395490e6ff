WITH deliveries AS (
    SELECT DISTINCT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM sales_feed
)
SELECT order_datetime::DATE AS sale_date, channel,
    sum(net) AS total_net_amount, sum(quantity)::BIGINT AS total_quantity, count(*) AS transactions
FROM deliveries
WHERE abs(received_at::DATE - order_datetime::DATE) <= 2
    AND order_datetime::DATE + 2 < (SELECT max(received_at)::DATE FROM sales_feed)
GROUP BY ALL
