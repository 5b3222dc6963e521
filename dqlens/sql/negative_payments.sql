-- Raw payments with a negative amount.
SELECT id, order_id, payment_method, amount FROM raw_payments WHERE amount < 0
