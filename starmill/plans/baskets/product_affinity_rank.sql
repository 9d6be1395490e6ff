WITH RECURSIVE lines AS (
    SELECT DISTINCT store_id, customer_id, order_datetime, product_id
    FROM raw_sales
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_datetime IS NOT NULL AND product_id IS NOT NULL
),
links AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM lines AS a
    JOIN lines AS b USING (store_id, customer_id, order_datetime)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
products AS (SELECT product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY product_id),
scores (iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM products
    UNION ALL
    SELECT iteration + 1, neighbour, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores
    JOIN links USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbours, score
FROM products
JOIN scores USING (product_id)
WHERE iteration = 20
