-- uses: stg_customers, stg_products, stg_orders, stg_order_items
-- uses: stg_events, stg_payments, stg_shipments, stg_support_tickets
WITH described AS (
    SELECT 'stg_customers' AS table_name, row_number() OVER () AS place, *
    FROM (DESCRIBE FROM stg_customers)
    UNION ALL SELECT 'stg_products', row_number() OVER (), * FROM (DESCRIBE FROM stg_products)
    UNION ALL SELECT 'stg_orders', row_number() OVER (), * FROM (DESCRIBE FROM stg_orders)
    UNION ALL SELECT 'stg_order_items', row_number() OVER (), *
    FROM (DESCRIBE FROM stg_order_items)
    UNION ALL SELECT 'stg_events', row_number() OVER (), * FROM (DESCRIBE FROM stg_events)
    UNION ALL SELECT 'stg_payments', row_number() OVER (), * FROM (DESCRIBE FROM stg_payments)
    UNION ALL SELECT 'stg_shipments', row_number() OVER (), * FROM (DESCRIBE FROM stg_shipments)
    UNION ALL SELECT 'stg_support_tickets', row_number() OVER (), *
    FROM (DESCRIBE FROM stg_support_tickets)
), records AS (
    SELECT 'stg_customers' AS table_name, to_json(t) AS record FROM stg_customers t
    UNION ALL SELECT 'stg_products', to_json(t) FROM stg_products t
    UNION ALL SELECT 'stg_orders', to_json(t) FROM stg_orders t
    UNION ALL SELECT 'stg_order_items', to_json(t) FROM stg_order_items t
    UNION ALL SELECT 'stg_events', to_json(t) FROM stg_events t
    UNION ALL SELECT 'stg_payments', to_json(t) FROM stg_payments t
    UNION ALL SELECT 'stg_shipments', to_json(t) FROM stg_shipments t
    UNION ALL SELECT 'stg_support_tickets', to_json(t) FROM stg_support_tickets t
)
SELECT
    table_name,
    column_name,
    place::INT AS column_position,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    count(record) AS row_count,
    count(record) - count(record ->> column_name) AS null_count
FROM described LEFT JOIN records USING (table_name)
GROUP BY ALL
