WITH batches AS (
    SELECT received_at::DATE AS batch_date, count(*) AS batch_rows, [
        'not_null:sale_id: ' || nullif(count(*) - count(sale_id), 0),
        'not_null:order_datetime: ' || nullif(count(*) - count(order_datetime), 0),
        'unique:sale_id: ' || nullif(count(*) - count(DISTINCT [sale_id]), 0),
        'fk:store_id->store_id: ' || nullif(count(DISTINCT [store_id]) FILTER (is_known IS NOT TRUE), 0)
    ] AS findings
    FROM (SELECT *, store_id IN (SELECT store_id FROM raw_stores) AS is_known FROM sales_feed)
    GROUP BY batch_date
)
SELECT batch_date, batch_rows, list_count(findings)::INTEGER AS failed_checks, failed_checks = 0 AS passed,
    list_aggregate(findings, 'string_agg', '; ') AS message
FROM batches
