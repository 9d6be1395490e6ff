WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
changes AS (
    SELECT product_id, changed_at, unit_cost
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
),
costed AS (
    SELECT sales.*, CASE WHEN changed_at IS NULL THEN listed_cost ELSE unit_cost END AS unit_cost
    FROM sales
    LEFT JOIN (SELECT product_id, min(unit_cost) AS listed_cost FROM raw_products GROUP BY ALL) USING (product_id)
    ASOF LEFT JOIN changes ON sales.product_id = changes.product_id AND order_datetime >= changed_at
)
SELECT product_id, date_trunc('month', order_datetime)::DATE AS month_start, count(*) AS sale_rows,
    count(net) FILTER (unit_cost IS NOT NULL) AS costed_rows,
    sum(net) FILTER (unit_cost IS NOT NULL) AS total_net_amount,
    sum(quantity::DECIMAL(20, 0) * unit_cost) FILTER (net IS NOT NULL) AS total_cost,
    total_net_amount - total_cost AS margin
FROM costed
WHERE product_id IS NOT NULL AND order_datetime IS NOT NULL
GROUP BY product_id, month_start
