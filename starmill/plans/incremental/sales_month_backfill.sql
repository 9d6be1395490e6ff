WITH corrections AS (
    SELECT * EXCLUDE (delivery_id, received_at)
    FROM sales_feed
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
fates AS (
    SELECT *, 'kept' AS fate FROM raw_sales ANTI JOIN corrections USING (sale_id)
    UNION ALL SELECT *, 'removed' FROM raw_sales SEMI JOIN corrections USING (sale_id)
    UNION ALL SELECT *, 'added' FROM corrections
)
SELECT date_trunc('month', order_datetime)::DATE AS month_start,
    count(*) FILTER (fate <> 'added') AS rows_before, count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added, count(*) FILTER (fate <> 'removed') AS rows_after,
    bool_or(fate <> 'kept') AS rewritten,
    sum(try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)))
        FILTER (fate <> 'removed') AS total_net_amount
FROM fates
GROUP BY month_start
