WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
)
SELECT year(order_datetime)::INTEGER AS sale_year, quarter(order_datetime)::INTEGER AS sale_quarter,
    category, sub_category, unit_cost >= 9 AS premium_flag, count(*) AS sale_rows,
    sum(net) AS total_net_amount, sum(quantity::DECIMAL(20, 0) * unit_cost) AS total_cost,
    total_net_amount - total_cost AS margin, margin::DOUBLE / nullif(total_net_amount, 0)::DOUBLE AS margin_rate
FROM sales
JOIN raw_products USING (product_id)
WHERE order_datetime IS NOT NULL AND net IS NOT NULL AND unit_cost IS NOT NULL
GROUP BY sale_year, sale_quarter, category, sub_category, premium_flag
