SELECT store_id, sale_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - sale_date - 1)::INTEGER AS silent_days
FROM (
    SELECT *, lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS next_date
    FROM (SELECT DISTINCT store_id, order_datetime::DATE AS sale_date FROM raw_sales WHERE store_id IS NOT NULL)
)
WHERE silent_days >= 3
