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
files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
        ['sale_id', 'order_datetime', 'store_id', 'product_id', 'customer_id',
         'quantity', 'unit_price', 'discount', 'payment_type', 'channel'] AS wanted
    FROM split_lines
    GROUP BY file_name
)
SELECT file_name, list_has_all(names, wanted) AND list_has_all(wanted, names) AS passed,
    list_aggregate(list_sort([name FOR name IN wanted IF name NOT IN names]), 'string_agg', ', ') AS missing_columns,
    list_aggregate(list_sort(list_distinct([name FOR name IN names IF name NOT IN wanted])), 'string_agg', ', ')
        AS extra_columns
FROM files
