SELECT table_name, column_name, value_field, count(*) AS n_records
FROM (
    SELECT 'raw_orders', 'status', status FROM raw_orders
    WHERE status NOT IN ('completed', 'returned', 'pending')
    UNION ALL
    SELECT 'raw_payments', 'payment_status', payment_status FROM raw_payments
    WHERE payment_status NOT IN ('captured', 'failed', 'refunded')
    UNION ALL
    SELECT 'raw_shipments', 'shipment_status', shipment_status FROM raw_shipments
    WHERE shipment_status NOT IN ('pending', 'shipped', 'delivered', 'returned')
    UNION ALL
    SELECT 'raw_support_tickets', 'priority', priority FROM raw_support_tickets
    WHERE priority NOT IN ('low', 'medium', 'high')
    UNION ALL
    SELECT 'raw_support_tickets', 'status', status FROM raw_support_tickets
    WHERE status NOT IN ('open', 'resolved')
) cells(table_name, column_name, value_field)
GROUP BY ALL
