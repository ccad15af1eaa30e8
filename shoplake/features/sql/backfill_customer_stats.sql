SELECT
    c.customer_id,
    event_timestamp,
    age::BIGINT AS age,
    country,
    is_premium,
    count(order_id) AS total_orders,
    ifnull(sum(total_amount) FILTER (status = 'completed'), 0)::DOUBLE AS lifetime_value,
    ifnull(event_timestamp::DATE - max(order_date)::DATE, 999) AS days_since_last_order,
    ifnull(avg(total_amount) FILTER (status = 'completed'), 0) AS avg_order_value
FROM (
    SELECT *,
        unnest(generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH))
            AS event_timestamp
    FROM raw_customers
) c
LEFT JOIN raw_orders o ON o.customer_id = c.customer_id AND order_date < event_timestamp
GROUP BY c.customer_id, event_timestamp, age, country, is_premium
