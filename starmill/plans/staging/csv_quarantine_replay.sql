WITH split_lines AS (
    SELECT *, CASE
        WHEN line_text <> '' AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ]
    END AS fields
    FROM (
        SELECT file_name, line_no,
            CASE WHEN line_no = 1 AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END AS line_text
        FROM sales_csv_lines
    )
),
bound AS (
    SELECT file_name, line_no,
        ['sale_id', 'order_datetime', 'store_id', 'product_id', 'customer_id',
         'quantity', 'unit_price', 'discount', 'payment_type', 'channel'] AS wanted,
        list_has_all(names, wanted) AS header_ok, len(fields) = len(names) AS record_ok,
        [nullif(fields[list_position(names, name)], '') FOR name IN wanted] AS texts
    FROM split_lines
    LEFT JOIN (SELECT file_name, fields AS names FROM split_lines WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1 AND line_text <> ''
),
typed AS (
    SELECT file_name, line_no, texts[1] AS sale_id,
        CASE
            WHEN regexp_full_match(texts[2], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(texts[2] AS TIMESTAMP)
            WHEN regexp_full_match(texts[2], '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(texts[2], '%d/%m/%Y %H:%M')
        END AS order_datetime,
        texts[3] AS store_id, texts[4] AS product_id, texts[5] AS customer_id,
        CASE WHEN regexp_full_match(texts[6], '-?\d+') THEN try_cast(texts[6] AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(texts[7], '\$?-?\d+([.,]\d\d?)?')
            THEN try_cast(translate(texts[7], ',$', '.') AS DECIMAL(10, 2)) END AS unit_price,
        CASE WHEN regexp_full_match(texts[8], '\$?-?\d+([.,]\d\d?)?')
            THEN try_cast(translate(texts[8], ',$', '.') AS DECIMAL(10, 2)) END AS discount,
        texts[9] AS payment_type, texts[10] AS channel,
        NOT (
            texts[2] IS NOT NULL AND order_datetime IS NULL OR texts[6] IS NOT NULL AND quantity IS NULL
            OR texts[7] IS NOT NULL AND unit_price IS NULL OR texts[8] IS NOT NULL AND discount IS NULL
        ) AS recovered,
        regexp_matches(concat(texts[2], texts[7], texts[8]), '[/,$]') AS is_local
    FROM bound
    WHERE header_ok AND record_ok
)
SELECT file_name, line_no, recovered FROM typed WHERE NOT recovered
UNION ALL BY NAME
SELECT * EXCLUDE is_local FROM typed WHERE recovered AND is_local
