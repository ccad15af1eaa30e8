-- uses: active_days
SELECT
    customer_id,
    (activity_date + 1)::TIMESTAMP AS event_timestamp,
    count(*) FILTER (event_type = 'page_view') AS page_views_30d,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_30d,
    count(*) FILTER (event_type = 'support_ticket') AS support_tickets,
    if(add_to_cart_30d > 0, count(*) FILTER (event_type = 'checkout') / add_to_cart_30d, 0)
        AS checkout_rate
FROM active_days JOIN raw_events USING (customer_id)
WHERE event_ts < activity_date + 1
GROUP BY customer_id, activity_date
