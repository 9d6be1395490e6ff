SELECT *, concat_ws(
    ',',
    CASE WHEN sale_id IS NULL THEN 'no_sale_id' END,
    CASE WHEN order_datetime IS NULL THEN 'no_order_datetime' END,
    CASE WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown_customer' END,
    CASE WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown_product' END,
    CASE WHEN (store_id IN (SELECT store_id FROM raw_stores)) IS NOT TRUE THEN 'unknown_store' END
) AS reasons
FROM raw_sales
WHERE reasons <> ''
