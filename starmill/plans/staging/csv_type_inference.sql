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
cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS column_no,
        unnest(fields) AS cell
    FROM split_lines
)
SELECT file_name, column_no, column_name,
    count(*) FILTER (is_missing) AS missing_values, count(*) FILTER (NOT is_missing) AS present_values,
    CASE
        WHEN present_values = 0 THEN 'empty'
        WHEN bool_and(is_missing OR regexp_full_match(cell, '-?\d{1,18}')) THEN 'integer'
        WHEN bool_and(is_missing OR regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'float'
        ELSE 'text'
    END AS inferred_type
FROM (SELECT file_name, width, column_no, cell AS column_name FROM cells WHERE line_no = 1)
LEFT JOIN (SELECT *, cell IN ('', 'NA', 'null') AS is_missing FROM cells WHERE line_no > 1)
    USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
