-- Paid dollars split by how far each payment links: to a known customer, to an order only, or to nothing.
WITH owner AS (SELECT id AS order_id, max(user_id) AS customer_id FROM raw_orders WHERE id IS NOT NULL GROUP BY id),
known AS (SELECT DISTINCT id AS customer_id FROM raw_customers WHERE id IS NOT NULL),
p AS (
  SELECT CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount,
    o.order_id IS NOT NULL AS has_order, k.customer_id IS NOT NULL AS has_customer
  FROM raw_payments r LEFT JOIN owner o ON r.order_id = o.order_id LEFT JOIN known k ON o.customer_id = k.customer_id)
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_paid,
  CAST(coalesce(sum(amount) FILTER (WHERE has_customer), 0) AS DECIMAL(28,2)) AS attributed_to_customers,
  CAST(coalesce(sum(amount) FILTER (WHERE has_order AND NOT has_customer), 0) AS DECIMAL(28,2)) AS on_orders_without_customer,
  CAST(coalesce(sum(amount) FILTER (WHERE NOT has_order), 0) AS DECIMAL(28,2)) AS on_unknown_orders,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS payments_without_amount
FROM p
