WITH RECURSIVE lines AS (
    SELECT DISTINCT store_id, customer_id, order_datetime, product_id
    FROM raw_sales
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_datetime IS NOT NULL AND product_id IS NOT NULL
),
items AS (
    SELECT *, max(basket) OVER () AS all_baskets
    FROM (SELECT dense_rank() OVER (ORDER BY store_id, customer_id, order_datetime) AS basket, product_id FROM lines)
),
occurrences (basket, members, baskets, all_baskets) AS (
    SELECT basket, [product_id], count(*) OVER (PARTITION BY product_id), all_baskets FROM items
    UNION ALL
    SELECT basket, list_append(members, product_id), count(*) OVER (PARTITION BY members, product_id), all_baskets
    FROM occurrences
    JOIN items USING (basket, all_baskets)
    WHERE product_id > members[-1] AND baskets >= 5 AND baskets * 1000 >= all_baskets
)
SELECT array_to_string(members, ',') AS products, len(members)::INTEGER AS set_size, baskets,
    baskets / all_baskets AS support
FROM occurrences
WHERE baskets >= 5 AND baskets * 1000 >= all_baskets
GROUP BY members, baskets, all_baskets
