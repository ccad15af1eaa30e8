SELECT status, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total
FROM raw_orders
GROUP BY status
