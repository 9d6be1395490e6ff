WITH rated AS (
    SELECT *, CASE WHEN date_key BETWEEN 10101 AND 99991231 THEN
            try(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100))
        END AS keyed,
        ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
         'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(keyed)] = month_name
        AND full_date = keyed AND day = day(keyed) AND month = month(keyed) AND quarter = quarter(keyed)
        AND year = year(keyed) AND is_weekend = (isodow(keyed) >= 6)::INTEGER AS is_right
    FROM ref_calendar
),
supplied AS (
    SELECT date_key, count(*) AS calendar_rows,
        CASE
            WHEN count(DISTINCT (full_date, day, month, month_name, quarter, year, is_weekend)) > 1 THEN 'conflicting'
            WHEN bool_and(is_right IS TRUE) THEN 'ok'
            ELSE 'wrong'
        END AS status
    FROM rated
    GROUP BY date_key
),
sold AS (
    SELECT strftime(order_datetime, '%Y%m%d')::INTEGER AS date_key, count(*) AS sale_rows
    FROM raw_sales
    WHERE order_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT date_key, coalesce(calendar_rows, 0) AS calendar_rows, coalesce(sale_rows, 0) AS sale_rows,
    coalesce(status, 'missing') AS status
FROM supplied
FULL JOIN sold USING (date_key)
