WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
)
SELECT grouping(month_start, channel, payment_type)::INTEGER AS rolled_up, month_start, channel, payment_type,
    count(*) AS sale_rows, count(*) FILTER (discount > 0) AS discounted_rows, count(DISTINCT customer_id) AS customers,
    sum(discount) AS total_discount, sum(net) AS total_net_amount
FROM (SELECT *, date_trunc('month', order_datetime)::DATE AS month_start FROM sales)
GROUP BY CUBE (month_start, channel, payment_type)
HAVING count(*) > 0
