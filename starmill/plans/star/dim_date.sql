WITH supplied AS (
    SELECT *
    FROM ref_calendar
    QUALIFY row_number() OVER (
        PARTITION BY date_key ORDER BY full_date, day, month, month_name, quarter, year, is_weekend
    ) = 1
),
derived AS (
    SELECT DISTINCT strftime(order_datetime, '%Y%m%d')::INTEGER AS date_key, order_datetime::DATE,
        day(order_datetime)::INTEGER, month(order_datetime)::INTEGER,
        ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
         'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(order_datetime)],
        quarter(order_datetime)::INTEGER, year(order_datetime)::INTEGER, (isodow(order_datetime) >= 6)::INTEGER
    FROM raw_sales
    WHERE order_datetime IS NOT NULL
)
SELECT row_number() OVER (ORDER BY date_key) AS date_sk, *
FROM (SELECT * FROM supplied UNION ALL SELECT * FROM derived ANTI JOIN supplied USING (date_key))
