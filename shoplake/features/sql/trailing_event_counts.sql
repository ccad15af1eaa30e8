-- uses: active_days
SELECT
    customer_id,
    activity_date,
    count(*) FILTER (event_type = 'page_view') AS page_views_30d,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_30d,
    count(*) FILTER (event_type = 'checkout') AS checkout_events_30d
FROM active_days JOIN raw_events USING (customer_id)
WHERE event_ts::DATE BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
