SELECT order_id, customer_id, order_date, status, total_amount, change_seq AS last_change_seq
FROM (
    SELECT DISTINCT ON (order_id) *
    FROM (
        SELECT * FROM raw_orders
        UNION ALL BY NAME
        SELECT * FROM order_changes WHERE change_type IN ('insert', 'update', 'delete')
    )
    ORDER BY change_seq DESC NULLS LAST
)
WHERE change_type IS DISTINCT FROM 'delete'
