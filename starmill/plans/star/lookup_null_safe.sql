SELECT sale_id, order_datetime, raw_sales.customer_id, customer_sk
FROM raw_sales
JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk FROM raw_customers) AS customers
    ON raw_sales.customer_id IS NOT DISTINCT FROM customers.customer_id
