-- Staged payments, amounts in dollars.
SELECT id AS payment_id, order_id, payment_method, CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount
FROM raw_payments
