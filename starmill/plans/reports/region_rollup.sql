WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
)
SELECT (4 - bit_count(grouping(region, state, city, store_id)))::INTEGER AS depth, region, state, city, store_id,
    count(*) AS sale_rows, count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS total_quantity, sum(net) AS total_net_amount
FROM sales
JOIN raw_stores USING (store_id)
GROUP BY ROLLUP (region, state, city, store_id)
HAVING count(*) > 0
