SELECT *
FROM (
    SELECT 'raw_orders', 'customer_id', order_id, customer_id FROM raw_orders
    WHERE customer_id NOT IN (SELECT customer_id FROM raw_customers)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', item_id, order_id FROM raw_order_items
    WHERE order_id NOT IN (SELECT order_id FROM raw_orders)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', item_id, product_id FROM raw_order_items
    WHERE product_id NOT IN (SELECT product_id FROM raw_products)
    UNION ALL
    SELECT 'raw_events', 'customer_id', event_id, customer_id FROM raw_events
    WHERE customer_id NOT IN (SELECT customer_id FROM raw_customers)
    UNION ALL
    SELECT 'raw_payments', 'order_id', payment_id, order_id FROM raw_payments
    WHERE order_id NOT IN (SELECT order_id FROM raw_orders)
    UNION ALL
    SELECT 'raw_shipments', 'order_id', shipment_id, order_id FROM raw_shipments
    WHERE order_id NOT IN (SELECT order_id FROM raw_orders)
    UNION ALL
    SELECT 'raw_support_tickets', 'customer_id', ticket_id, customer_id FROM raw_support_tickets
    WHERE customer_id NOT IN (SELECT customer_id FROM raw_customers)
) orphans(table_name, column_name, row_id, missing_key)
WHERE missing_key IS NOT NULL
