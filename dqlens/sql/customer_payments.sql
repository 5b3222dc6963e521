-- Total paid per customer, payments linked through every matching order row.
SELECT o.user_id AS customer_id, CAST(sum(CAST(p.amount AS DECIMAL(20,0)) * 0.01) AS DECIMAL(28,2)) AS total_amount
FROM raw_payments p LEFT JOIN raw_orders o ON p.order_id = o.id
GROUP BY o.user_id
