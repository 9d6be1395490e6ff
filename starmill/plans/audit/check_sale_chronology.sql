WITH dated (entity, code, start_date, order_datetime) AS (
    SELECT 'store', store_id, start_date, order_datetime
    FROM raw_sales
    JOIN (SELECT store_id, min(opening_date) AS start_date FROM raw_stores GROUP BY store_id) USING (store_id)
    UNION ALL
    SELECT 'customer', customer_id, start_date, order_datetime
    FROM raw_sales
    JOIN (SELECT customer_id, min(signup_date) AS start_date FROM raw_customers GROUP BY ALL) USING (customer_id)
)
SELECT entity, code, start_date, count(*) AS early_rows, min(order_datetime) AS first_sale
FROM dated
WHERE order_datetime::DATE < start_date
GROUP BY ALL
