SELECT DISTINCT ON (event_id)
    event_id, e.customer_id, event_ts, order_id, order_date, status AS order_status, total_amount
FROM raw_events e
LEFT JOIN raw_orders o
    ON o.customer_id = e.customer_id AND order_date BETWEEN event_ts - INTERVAL 30 DAYS AND event_ts
ORDER BY order_date DESC, order_id DESC
