WITH deliveries AS (
    SELECT DISTINCT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM sales_feed
),
placed AS (
    SELECT store_id, net,
        time_bucket(INTERVAL 15 MINUTE, order_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM deliveries
    WHERE store_id IS NOT NULL AND order_datetime IS NOT NULL
)
SELECT store_id, window_start, count(*) AS deliveries, sum(net) AS total_net_amount
FROM placed
GROUP BY ALL
