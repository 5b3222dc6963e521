-- Staged orders whose status is 'completed' or missing.
SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders
WHERE status = 'completed' OR status IS NULL
