WITH rated AS (
    SELECT date_trunc('hour', received_at) AS hour_start,
        sale_id IS NULL OR order_datetime IS NULL OR quantity IS NULL OR unit_price IS NULL OR discount IS NULL
            AS is_incomplete,
        NOT coalesce(
            customer_id IN (SELECT customer_id FROM raw_customers)
            AND product_id IN (SELECT product_id FROM raw_products)
            AND store_id IN (SELECT store_id FROM raw_stores),
            false
        ) AS is_orphan
    FROM sales_feed
)
SELECT hour_start, count(*) AS feed_rows, count(*) FILTER (is_incomplete) AS incomplete_rows,
    count(*) FILTER (is_orphan) AS orphan_rows, count(*) FILTER (is_incomplete OR is_orphan) AS faulty_rows,
    faulty_rows * 5 > feed_rows AS alert
FROM rated
GROUP BY hour_start
