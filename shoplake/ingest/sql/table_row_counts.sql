SELECT 'customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'orders', count(*) FROM raw_orders
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'events', count(*) FROM raw_events
UNION ALL SELECT 'payments', count(*) FROM raw_payments
UNION ALL SELECT 'shipments', count(*) FROM raw_shipments
UNION ALL SELECT 'support_tickets', count(*) FROM raw_support_tickets
