-- uses: table_row_counts, unique_failures, accepted_values_failures, orphan_rows
WITH declared(table_name, column_name, constraint_type) AS (
    VALUES
        ('raw_customers', 'customer_id', 'primary_key'),
        ('raw_products', 'product_id', 'primary_key'),
        ('raw_orders', 'order_id', 'primary_key'),
        ('raw_order_items', 'item_id', 'primary_key'),
        ('raw_events', 'event_id', 'primary_key'),
        ('raw_payments', 'payment_id', 'primary_key'),
        ('raw_shipments', 'shipment_id', 'primary_key'),
        ('raw_support_tickets', 'ticket_id', 'primary_key'),
        ('raw_customers', 'email', 'unique'),
        ('raw_orders', 'status', 'accepted_values'),
        ('raw_payments', 'payment_status', 'accepted_values'),
        ('raw_shipments', 'shipment_status', 'accepted_values'),
        ('raw_support_tickets', 'priority', 'accepted_values'),
        ('raw_support_tickets', 'status', 'accepted_values'),
        ('raw_orders', 'customer_id', 'foreign_key'),
        ('raw_order_items', 'order_id', 'foreign_key'),
        ('raw_order_items', 'product_id', 'foreign_key'),
        ('raw_events', 'customer_id', 'foreign_key'),
        ('raw_payments', 'order_id', 'foreign_key'),
        ('raw_shipments', 'order_id', 'foreign_key'),
        ('raw_support_tickets', 'customer_id', 'foreign_key')
), ids(table_name, column_name, id) AS (
    SELECT 'raw_customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'raw_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'item_id', item_id FROM raw_order_items
    UNION ALL SELECT 'raw_events', 'event_id', event_id FROM raw_events
    UNION ALL SELECT 'raw_payments', 'payment_id', payment_id FROM raw_payments
    UNION ALL SELECT 'raw_shipments', 'shipment_id', shipment_id FROM raw_shipments
    UNION ALL SELECT 'raw_support_tickets', 'ticket_id', ticket_id FROM raw_support_tickets
), violations(table_name, column_name, constraint_type, failures, failing_rows) AS (
    SELECT table_name, column_name, 'primary_key', 1, 1 FROM ids WHERE id IS NULL
    UNION ALL
    SELECT table_name, column_name, 'primary_key', 1, count(*) FROM ids
    GROUP BY table_name, column_name, id HAVING count(id) > 1
    UNION ALL
    SELECT table_name, column_name, 'unique', 1, n_records FROM unique_failures
    UNION ALL
    SELECT table_name, column_name, 'accepted_values', 1, n_records FROM accepted_values_failures
    UNION ALL
    SELECT table_name, column_name, 'foreign_key', 1, 1 FROM orphan_rows
)
SELECT
    d.*,
    row_count AS checked_rows,
    count(v.failures) AS failures,
    ifnull(sum(v.failing_rows), 0)::BIGINT AS failing_rows,
    count(v.failures) = 0 AS passed
FROM declared d
LEFT JOIN violations v USING (table_name, column_name, constraint_type)
JOIN table_row_counts n ON d.table_name = 'raw_' || n.table_name
GROUP BY ALL
