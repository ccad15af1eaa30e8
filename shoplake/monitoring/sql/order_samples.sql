SELECT
    column_name,
    order_date < TIMESTAMP '2024-01-01' AS in_baseline,
    if(order_date IS NULL, NULL, number::DOUBLE) AS value
FROM (
    SELECT 'total_amount', order_date, total_amount FROM raw_orders
    UNION ALL
    SELECT unnest(['quantity', 'unit_price']), order_date, unnest([quantity, unit_price])
    FROM raw_order_items LEFT JOIN raw_orders USING (order_id)
) cells(column_name, order_date, number)
