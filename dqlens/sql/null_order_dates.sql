-- Raw orders without an order date.
SELECT id, user_id, order_date, status FROM raw_orders WHERE order_date IS NULL
