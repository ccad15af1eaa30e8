SELECT 'raw_customers' AS table_name, 'age' AS column_name, customer_id AS row_id
FROM raw_customers WHERE age IS NULL
UNION ALL
SELECT 'raw_orders', 'customer_id', order_id FROM raw_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'raw_orders', 'order_date', order_id FROM raw_orders WHERE order_date IS NULL
UNION ALL
SELECT 'raw_orders', 'status', order_id FROM raw_orders WHERE status IS NULL
UNION ALL
SELECT 'raw_orders', 'total_amount', order_id FROM raw_orders WHERE total_amount IS NULL
UNION ALL
SELECT 'raw_order_items', 'product_id', item_id FROM raw_order_items WHERE product_id IS NULL
UNION ALL
SELECT 'raw_order_items', 'quantity', item_id FROM raw_order_items WHERE quantity IS NULL
UNION ALL
SELECT 'raw_order_items', 'unit_price', item_id FROM raw_order_items WHERE unit_price IS NULL
UNION ALL
SELECT 'raw_events', 'customer_id', event_id FROM raw_events WHERE customer_id IS NULL
UNION ALL
SELECT 'raw_events', 'event_type', event_id FROM raw_events WHERE event_type IS NULL
