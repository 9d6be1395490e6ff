WITH lines AS (
    SELECT DISTINCT store_id, customer_id, order_datetime, product_id
    FROM raw_sales
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_datetime IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS a_baskets, b.baskets AS b_baskets, count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT (store_id, customer_id, order_datetime)) FROM lines) / (a.baskets * b.baskets)
        AS lift
FROM counted AS a
JOIN counted AS b USING (store_id, customer_id, order_datetime)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
