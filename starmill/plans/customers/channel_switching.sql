WITH orders AS (
    SELECT DISTINCT customer_id, order_datetime, channel
    FROM raw_sales
    WHERE customer_id <> 'C000000000' AND order_datetime IS NOT NULL AND channel IS NOT NULL
),
steps AS (
    SELECT customer_id, lag(channel) OVER timeline AS from_channel, channel AS to_channel,
        order_datetime::DATE - lag(order_datetime::DATE) OVER timeline AS gap_days
    FROM orders
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_datetime, channel)
)
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT customer_id) AS members,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS move_share, avg(gap_days) AS mean_gap_days
FROM steps
WHERE from_channel IS NOT NULL
GROUP BY from_channel, to_channel
