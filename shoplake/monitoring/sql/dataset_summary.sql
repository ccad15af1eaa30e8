WITH whole_rows AS (
    SELECT 'raw_orders' AS table_name, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNION ALL SELECT 'raw_events', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events)
    UNION ALL SELECT 'order_changes', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_changes)
    UNION ALL SELECT 'prediction_log', [*COLUMNS(*)]
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (if(isnan(score), NULL, score + 0) AS score) FROM prediction_log)
    )
), records AS (
    SELECT table_name, cells[2:] AS cells FROM whole_rows
), by_column AS (
    SELECT table_name, place, count(*) - count(cell) AS missing, count(DISTINCT cell) AS variants
    FROM (
        SELECT table_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
        FROM records
    )
    GROUP BY ALL
), by_table AS (
    SELECT table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS duplicate_rows
    FROM records
    GROUP BY ALL
)
SELECT
    table_name,
    row_count,
    count(*)::INT AS column_count,
    sum(missing)::BIGINT AS missing_cells,
    duplicate_rows,
    (count(*) FILTER (variants = 0))::INT AS empty_columns,
    (count(*) FILTER (variants = 1))::INT AS constant_columns
FROM by_table JOIN by_column USING (table_name)
GROUP BY ALL
