SELECT * EXCLUDE (delivery_id, received_at), delivery_id, received_at
FROM sales_feed
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, delivery_id DESC) = 1
