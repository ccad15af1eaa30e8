SELECT order_id, customer_id, order_date, status, total_amount::DOUBLE AS total_amount
FROM raw_orders
