WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
changes AS (
    SELECT customer_id, changed_at, loyalty_tier AS changed_tier
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
)
SELECT date_trunc('month', order_datetime)::DATE AS month_start,
    CASE WHEN changed_at IS NULL THEN first_tier ELSE changed_tier END AS loyalty_tier,
    count(*) AS sale_rows, count(DISTINCT sales.customer_id) AS customers, sum(net) AS total_net_amount
FROM sales
LEFT JOIN (SELECT customer_id, min(loyalty_tier) AS first_tier FROM raw_customers GROUP BY ALL) USING (customer_id)
ASOF LEFT JOIN changes ON sales.customer_id = changes.customer_id AND order_datetime >= changed_at
WHERE order_datetime IS NOT NULL
GROUP BY ALL
