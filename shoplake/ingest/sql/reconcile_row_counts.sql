-- uses: table_row_counts, apply_order_changes as orders_now
SELECT
    table_name,
    row_count AS actual_rows,
    if(table_name = 'orders', order_count, row_count) AS expected_rows,
    actual_rows - expected_rows AS difference,
    actual_rows = expected_rows AS matches
FROM table_row_counts, (SELECT count(*) AS order_count FROM orders_now)
