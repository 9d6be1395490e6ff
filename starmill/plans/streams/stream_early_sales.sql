SELECT DISTINCT delivery_id, sale_id, customer_id, received_at,
    CASE WHEN first_record <= received_at + INTERVAL 7 DAY THEN 'released' ELSE 'unresolved' END AS status,
    CASE WHEN status = 'released' THEN greatest(received_at, first_record) END AS released_at
FROM sales_feed
ANTI JOIN raw_customers USING (customer_id)
LEFT JOIN (SELECT customer_id, min(changed_at) AS first_record FROM customer_updates GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL
