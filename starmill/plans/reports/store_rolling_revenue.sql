WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
sold AS (
    SELECT store_id, order_datetime::DATE AS sale_date, count(*) AS sold_rows, sum(net) AS net
    FROM sales
    WHERE store_id IS NOT NULL AND order_datetime IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold
    GROUP BY store_id
)
SELECT store_id, sale_date, coalesce(sold_rows, 0) AS sale_rows, coalesce(net, 0) AS day_net,
    coalesce(sum(net) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 6 PRECEDING), 0) AS net_7_days,
    coalesce(sum(net) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 27 PRECEDING), 0) AS net_28_days
FROM days
LEFT JOIN sold USING (store_id, sale_date)
