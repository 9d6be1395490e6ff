WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
fanned AS (
    SELECT order_datetime::DATE AS sale_date, net, (order_datetime IS NOT NULL)::BIGINT
        * (SELECT count(*) FROM raw_customers WHERE raw_customers.customer_id = sales.customer_id)
        * (SELECT count(*) FROM raw_products WHERE raw_products.product_id = sales.product_id)
        * (SELECT count(*) FROM raw_stores WHERE raw_stores.store_id = sales.store_id) AS fan_out
    FROM sales
)
SELECT sale_date, count(*) AS source_rows, sum(fan_out)::BIGINT AS fact_rows,
    count(*) FILTER (fan_out = 0) AS dropped_rows, sum(greatest(fan_out - 1, 0))::BIGINT AS extra_rows,
    coalesce(sum(net), 0) AS source_net, coalesce(sum(net * fan_out), 0) AS fact_net, fact_rows = source_rows AS passed
FROM fanned
GROUP BY sale_date
