SELECT row_number() OVER (ORDER BY product_id, product_name, category, sub_category, brand, unit_cost) AS product_sk,
    product_id AS product_code, product_name, category, sub_category, brand, unit_cost,
    coalesce(unit_cost >= 9, false) AS premium_flag
FROM raw_products
