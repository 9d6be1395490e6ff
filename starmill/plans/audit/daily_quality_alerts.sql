WITH sold AS (
    SELECT sale_date, count(*) AS sale_rows, count(*) FILTER (is_orphan) AS orphan_rows
    FROM (
        SELECT order_datetime::DATE AS sale_date, NOT coalesce(
            customer_id IN (SELECT customer_id FROM raw_customers)
            AND product_id IN (SELECT product_id FROM raw_products)
            AND store_id IN (SELECT store_id FROM raw_stores),
            false
        ) AS is_orphan
        FROM raw_sales
    )
    GROUP BY sale_date
),
days AS (
    SELECT sale_date, coalesce(sold.sale_rows, 0) AS sale_rows, coalesce(sold.orphan_rows, 0) AS orphan_rows,
        coalesce(sum(sold.sale_rows) OVER baseline, 0)::BIGINT AS base_rows,
        coalesce(sum(sold.orphan_rows) OVER baseline, 0)::BIGINT AS base_orphans
    FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM sold)
    LEFT JOIN sold USING (sale_date)
    WINDOW baseline AS (ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, sale_rows * 28 * 4 < base_rows AS low_volume,
    orphan_rows >= 3 AND orphan_rows::HUGEINT * base_rows > 3 * base_orphans::HUGEINT * sale_rows AS orphan_spike
FROM days
