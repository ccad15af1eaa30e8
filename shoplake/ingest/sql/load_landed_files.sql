-- uses: table_row_counts
WITH records AS (
    SELECT 'customers' AS table_name, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNION ALL SELECT 'products', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNION ALL SELECT 'orders', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNION ALL SELECT 'order_items', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNION ALL SELECT 'events', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events)
    UNION ALL SELECT 'payments', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
    UNION ALL SELECT 'shipments', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_shipments)
    UNION ALL SELECT 'support_tickets', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_support_tickets)
)
SELECT
    table_name,
    row_count,
    ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    min(cells[1]::BIGINT) AS min_id,
    max(cells[1]::BIGINT) AS max_id
FROM table_row_counts LEFT JOIN records USING (table_name)
GROUP BY ALL
