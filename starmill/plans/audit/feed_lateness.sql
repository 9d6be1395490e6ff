WITH stores AS (
    SELECT store_id, count(*) AS deliveries, count(*) FILTER (lag < 0) AS early_rows,
        count(*) FILTER (lag > 86400) AS late_rows, list(lag ORDER BY lag) AS lags
    FROM (
        SELECT DISTINCT delivery_id, store_id,
            floor((epoch_us(received_at) - epoch_us(order_datetime)) * 0.000001::DECIMAL(7, 6))::BIGINT AS lag
        FROM sales_feed
        WHERE order_datetime IS NOT NULL
    )
    GROUP BY store_id
)
SELECT * EXCLUDE (lags), lags[(deliveries + 1) // 2] AS median_lag, lags[(95 * deliveries + 99) // 100] AS p95_lag,
    lags[deliveries] AS max_lag
FROM stores
