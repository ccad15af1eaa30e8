-- A missed row lies below the cursor, so the cursor is the newest of all earlier deliveries.
WITH visible AS (
    SELECT * FROM order_changes WHERE change_type IN ('insert', 'update')
), loaded AS (
    SELECT * FROM visible v
    WHERE changed_at >= ALL (SELECT changed_at FROM visible WHERE sync_date < v.sync_date)
)
SELECT DISTINCT ON (order_id) order_id, customer_id, order_date, status, total_amount, changed_at
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM loaded)
ORDER BY changed_at DESC NULLS LAST, change_seq DESC
