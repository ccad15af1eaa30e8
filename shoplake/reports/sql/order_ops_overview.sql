SELECT order_id, customer_id, status AS order_status, payment_status, shipment_status,
       total_amount, order_date
FROM raw_orders LEFT JOIN raw_payments USING (order_id) LEFT JOIN raw_shipments USING (order_id)
