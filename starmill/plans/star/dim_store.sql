SELECT row_number() OVER (ORDER BY store_id, store_name, city, state, region, store_format, opening_date) AS store_sk,
    store_id AS store_code, store_name, city, state, region, store_format, opening_date
FROM raw_stores
