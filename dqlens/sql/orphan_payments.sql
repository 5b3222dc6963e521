-- Raw payments whose non-NULL order_id matches no raw order id.
SELECT p.id, p.order_id, p.payment_method, p.amount FROM raw_payments p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
