WITH RECURSIVE people AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email,
        [lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), lower(trim(city, ' '))] AS name_and_city
    FROM raw_customers
    WHERE customer_id IS NOT NULL
),
traits AS (
    SELECT customer_id, [email] AS trait FROM people WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, name_and_city FROM people WHERE len([part FOR part IN name_and_city IF part <> '']) = 3
),
spokes AS (SELECT customer_id AS member, min(customer_id) OVER (PARTITION BY trait) AS hub FROM traits),
links (here, there) AS (SELECT member, hub FROM spokes UNION SELECT hub, member FROM spokes),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
),
codes AS (SELECT customer_id, min(origin) AS customer_code FROM reached GROUP BY customer_id),
ranked AS (
    SELECT *, first_name || ' ' || last_name AS name, row_number() OVER (
        ORDER BY signup_date DESC NULLS LAST, customer_id, first_name, last_name, email, city, state, loyalty_tier
    ) AS place
    FROM raw_customers JOIN codes USING (customer_id)
),
merged AS (
    SELECT customer_code,
        first(name ORDER BY place) FILTER (name <> '') AS full_name,
        first(email ORDER BY place) FILTER (email <> '') AS email,
        first(city ORDER BY place) FILTER (city <> '') AS city,
        first(state ORDER BY place) FILTER (city <> '') AS state,
        first(loyalty_tier ORDER BY place) FILTER (loyalty_tier <> '') AS loyalty_tier,
        min(signup_date) AS signup_date,
        count(DISTINCT customer_id) AS merged_ids
    FROM ranked
    GROUP BY customer_code
),
sold AS (SELECT customer_code, count(*) AS n FROM raw_sales JOIN codes USING (customer_id) GROUP BY customer_code)
SELECT row_number() OVER (ORDER BY customer_code) AS customer_sk, merged.*, coalesce(n, 0) AS sale_rows
FROM merged LEFT JOIN sold USING (customer_code)
