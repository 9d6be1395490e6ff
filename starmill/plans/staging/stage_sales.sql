WITH spellings AS (
    SELECT label, spelling, count(*) AS sale_rows,
        regexp_replace(lower(strip_accents(spelling)), '[^\p{L}\p{N}]+', '', 'g') AS folded
    FROM raw_sales UNPIVOT (spelling FOR label IN (payment_type, channel))
    GROUP BY label, spelling
),
replacements AS (
    SELECT label, spelling,
        first_value(spelling) OVER (PARTITION BY label, folded ORDER BY sale_rows DESC, spelling) AS usual
    FROM spellings
    WHERE folded <> ''
),
recoded AS (
    SELECT nullif(translate(
        trim(regexp_replace(COLUMNS('_id$'), '[ \t\r\n]+', ' ', 'g'), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), ''), order_datetime, quantity, unit_price, discount, payment_type, channel
    FROM raw_sales
)
SELECT sale_id, order_datetime, store_id, product_id, customer_id, quantity, unit_price, discount,
    payment_types.usual AS payment_type, channels.usual AS channel
FROM recoded
LEFT JOIN replacements AS payment_types
    ON payment_types.label = 'payment_type' AND payment_types.spelling = payment_type
LEFT JOIN replacements AS channels ON channels.label = 'channel' AND channels.spelling = channel
