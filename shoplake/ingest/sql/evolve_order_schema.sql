SELECT * FROM raw_orders
UNION ALL BY NAME
SELECT order_id, customer_id, order_date, status, total_amount, sales_channel
FROM (SELECT DISTINCT * FROM order_changes WHERE change_type = 'insert')
