-- First and latest order date and order count per customer id.
SELECT user_id AS customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
  CAST(count(id) AS BIGINT) AS number_of_orders
FROM raw_orders GROUP BY user_id
