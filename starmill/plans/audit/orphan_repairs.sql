WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
orphans AS (
    SELECT 'customer' AS dimension, customer_id AS missing_key, net
    FROM sales ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'product', product_id, net FROM sales ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'store', store_id, net FROM sales ANTI JOIN raw_stores USING (store_id)
),
master_ids (kind, master_key) AS (
    SELECT 'customer', customer_id FROM raw_customers
    UNION SELECT 'product', product_id FROM raw_products
    UNION SELECT 'store', store_id FROM raw_stores
),
codes AS (
    SELECT id, nullif(translate(
        trim(regexp_replace(id, '[ \t\r\n]+', ' ', 'g'), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS code
    FROM (SELECT missing_key AS id FROM orphans UNION SELECT master_key FROM master_ids)
),
unambiguous AS (
    SELECT kind AS dimension, code, master_key
    FROM master_ids
    JOIN codes ON id = master_key
    QUALIFY count(*) OVER (PARTITION BY kind, code) = 1
)
SELECT dimension, missing_key, master_key, count(*) AS sale_rows, sum(net) AS total_net_amount
FROM orphans
JOIN codes ON id = missing_key
JOIN unambiguous USING (dimension, code)
GROUP BY ALL
