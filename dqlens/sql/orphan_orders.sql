-- Raw orders whose non-NULL user_id matches no raw customer id.
SELECT o.id, o.user_id, o.order_date, o.status FROM raw_orders o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.user_id)
