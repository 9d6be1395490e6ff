WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
marked AS (
    SELECT *, order_datetime > lag(order_datetime) OVER (PARTITION BY customer_id, store_id ORDER BY order_datetime)
        + INTERVAL 30 MINUTE AS opens_visit
    FROM sales
    WHERE customer_id <> 'C000000000' AND store_id IS NOT NULL AND order_datetime IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens_visit) OVER (PARTITION BY customer_id, store_id ORDER BY order_datetime) AS visit
    FROM marked
)
SELECT customer_id, store_id, min(order_datetime) AS visit_start, max(order_datetime) AS visit_end,
    count(*) AS sale_rows, sum(net) AS total_net_amount
FROM numbered
GROUP BY customer_id, store_id, visit
