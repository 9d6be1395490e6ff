WITH sales AS (
    SELECT *,
        try_cast(try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)) AS net
    FROM raw_sales
),
members AS (
    SELECT customer_id,
        ((SELECT max(order_datetime)::DATE FROM raw_sales) - max(order_datetime)::DATE)::INTEGER AS recency_days,
        count(DISTINCT order_datetime::DATE) AS frequency, coalesce(sum(net), 0) AS monetary
    FROM sales
    WHERE customer_id <> 'C000000000' AND order_datetime IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM members
