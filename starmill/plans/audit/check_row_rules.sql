WITH amounts AS (SELECT quantity::DECIMAL(20, 0) * unit_price AS gross, gross - discount AS net FROM raw_sales),
rules (rule_name, checked_rows, good_rows) AS (
    SELECT 'name_has_space', count(*), count(*) FILTER (first_name || ' ' || last_name LIKE '% %') FROM raw_customers
    UNION ALL SELECT 'gross_at_least_net', count(*), count(*) FILTER (gross >= net) FROM amounts
    UNION ALL SELECT 'gross_whole_cents', count(*), count(*) FILTER (gross = round(gross, 2)) FROM amounts
    UNION ALL SELECT 'net_not_negative', count(*), count(*) FILTER (net >= 0) FROM amounts
)
SELECT rule_name, checked_rows, checked_rows - good_rows AS violations, checked_rows = good_rows AS passed
FROM rules
