SELECT *, count(*) OVER (PARTITION BY sale_id) - 1 AS dropped_rows
FROM (SELECT * FROM raw_sales UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM sales_feed)
QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY delivery_id NULLS FIRST,
        order_datetime, store_id, product_id, customer_id, quantity, unit_price, discount, payment_type, channel
) = 1
