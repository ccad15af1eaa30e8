SELECT
    customer_id,
    count(*) AS total_orders,
    coalesce(sum(total_amount) FILTER (status = 'completed'), 0)::DOUBLE AS lifetime_value,
    sum(100 * total_amount) FILTER (status = 'completed')::DOUBLE
        / (100 * count(total_amount) FILTER (status = 'completed')) AS avg_order_value,
    DATE '2024-03-01' - max(order_date)::DATE AS days_since_last_order,
    count(*) FILTER (status = 'returned') / count(*) AS return_rate
FROM raw_orders
GROUP BY customer_id
