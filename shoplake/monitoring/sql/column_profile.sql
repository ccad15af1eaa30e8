WITH cells(table_name, column_name, number, text) AS (
    SELECT 'raw_customers', 'age', age::DOUBLE, NULL::VARCHAR FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'country', NULL, country FROM raw_customers
    UNION ALL SELECT 'raw_orders', 'total_amount', total_amount, NULL FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'status', NULL, status FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'quantity', quantity, NULL FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'unit_price', unit_price, NULL FROM raw_order_items
    UNION ALL SELECT 'raw_events', 'event_type', NULL, event_type FROM raw_events
), modes AS (
    SELECT DISTINCT ON (table_name, column_name)
        table_name, column_name, number AS mode_number, text AS mode_text
    FROM cells
    WHERE number IS NOT NULL OR text IS NOT NULL
    GROUP BY table_name, column_name, number, text
    ORDER BY count(*) DESC, number, text
)
SELECT
    table_name,
    column_name,
    count(number) + count(text) AS value_count,
    1 - value_count / count(*) AS missing_share,
    count(DISTINCT number) + count(DISTINCT text) AS distinct_count,
    mode_number,
    mode_text,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value,
    avg(number) AS mean,
    stddev_samp(number) AS deviation
FROM cells LEFT JOIN modes USING (table_name, column_name)
GROUP BY table_name, column_name, mode_number, mode_text
