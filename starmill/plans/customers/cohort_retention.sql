WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
        FROM raw_customers
        WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
        GROUP BY customer_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, order_datetime::DATE)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM cohorts
JOIN raw_sales USING (customer_id)
WHERE order_datetime >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
