SELECT product_id, count(*) AS sale_rows, regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept, regr_r2(ln(quantity), ln(unit_price)) AS r_squared
FROM raw_sales
WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
