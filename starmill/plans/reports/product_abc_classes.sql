WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
ranked AS (
    SELECT store_id, product_id, (row_number() OVER best_first)::INTEGER AS place, sum(net) AS total_net_amount,
        sum(sum(net)) OVER best_first AS so_far, sum(sum(net)) OVER (PARTITION BY store_id) AS whole
    FROM sales
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY store_id, product_id
    HAVING sum(net) > 0
    WINDOW best_first AS (PARTITION BY store_id ORDER BY sum(net) DESC, product_id)
)
SELECT * EXCLUDE (so_far, whole), so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - total_net_amount) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - total_net_amount) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
