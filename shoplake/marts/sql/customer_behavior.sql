SELECT
    customer_id,
    count(*) FILTER (event_type = 'page_view') AS page_views_30d,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_30d,
    count(*) FILTER (event_type = 'checkout') AS checkout_events_30d,
    count(*) FILTER (event_type = 'support_ticket') AS support_tickets,
    if(add_to_cart_30d > 0, checkout_events_30d / add_to_cart_30d, 0) AS checkout_rate,
    TIMESTAMP '2024-03-01' AS event_timestamp
FROM raw_events
GROUP BY customer_id
