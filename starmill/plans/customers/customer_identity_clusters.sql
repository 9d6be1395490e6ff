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
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
