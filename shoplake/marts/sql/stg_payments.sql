SELECT payment_id, order_id, payment_method, payment_status, amount::DOUBLE AS amount, paid_at
FROM raw_payments
