WITH cells (store_id, column_name, amount, lowest, highest) AS (
    SELECT store_id, 'quantity', quantity::DECIMAL(12, 2), 1, 100 FROM raw_sales
    UNION ALL SELECT store_id, 'unit_price', unit_price, 0.01, 500 FROM raw_sales
)
SELECT store_id, column_name, count(*) AS checked_rows, count(*) - count(amount) AS null_rows,
    count(*) FILTER (amount < lowest) AS below_rows, count(*) FILTER (amount > highest) AS above_rows,
    min(amount) AS min_value, max(amount) AS max_value, below_rows + above_rows = 0 AS passed
FROM cells
GROUP BY store_id, column_name
