WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
months AS (
    SELECT store_id, date_trunc('month', order_datetime)::DATE AS month_start, sum(net) AS month_net
    FROM sales
    WHERE store_id IS NOT NULL AND order_datetime IS NOT NULL AND net IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, last_month.month_net AS previous_month_net, last_year.month_net AS previous_year_net,
    sum(this.month_net) OVER (PARTITION BY this.store_id, year(this.month_start) ORDER BY this.month_start)
        AS year_to_date_net,
    CASE WHEN previous_year_net > 0 THEN (this.month_net - previous_year_net)::DOUBLE / previous_year_net::DOUBLE END
        AS year_growth
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.store_id = this.store_id AND last_month.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.store_id = this.store_id AND last_year.month_start = this.month_start - INTERVAL 12 MONTH
