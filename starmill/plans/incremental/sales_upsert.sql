WITH exported AS (
    SELECT *
    FROM raw_sales
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY
        order_datetime, store_id, product_id, customer_id, quantity, unit_price, discount, payment_type, channel
    ) = 1
),
corrections AS (
    SELECT * EXCLUDE (delivery_id, received_at)
    FROM sales_feed
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM exported ANTI JOIN corrections USING (sale_id)
UNION ALL SELECT *, 'updated' FROM corrections SEMI JOIN exported USING (sale_id)
UNION ALL SELECT *, 'inserted' FROM corrections ANTI JOIN exported USING (sale_id)
