SELECT sale_id, order_datetime, store_id, product_id, unit_price,
    quantile_disc(unit_price, 0.5) OVER product_month AS median_price, count(*) OVER product_month AS group_rows
FROM raw_sales
WHERE product_id IS NOT NULL AND order_datetime IS NOT NULL AND unit_price IS NOT NULL
WINDOW product_month AS (PARTITION BY product_id, date_trunc('month', order_datetime))
QUALIFY group_rows >= 5 AND (unit_price > 2 * median_price OR 2 * unit_price < median_price)
