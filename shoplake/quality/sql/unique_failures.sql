SELECT table_name, column_name, unique_field, count(*) AS n_records
FROM (
    SELECT 'raw_customers', 'email', email FROM raw_customers
    UNION ALL SELECT 'raw_payments', 'order_id', order_id::VARCHAR FROM raw_payments
    UNION ALL SELECT 'raw_shipments', 'order_id', order_id::VARCHAR FROM raw_shipments
    UNION ALL SELECT 'order_changes', 'change_seq', change_seq::VARCHAR FROM order_changes
) cells(table_name, column_name, unique_field)
GROUP BY ALL
HAVING count(unique_field) > 1
