WITH tidied AS (
    SELECT nullif(trim(regexp_replace(nfc_normalize(COLUMNS(* EXCLUDE signup_date)), '[ \t\r\n]+', ' ', 'g'), ' '), ''),
        signup_date
    FROM raw_customers
),
recased AS (
    SELECT * REPLACE (
        translate(customer_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id,
        translate(state, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS state,
        CASE WHEN regexp_full_match(email, '[^@]+@[^@]+')
            THEN translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS email
    )
    FROM tidied
)
SELECT *, count(*) AS source_rows
FROM recased
GROUP BY ALL
