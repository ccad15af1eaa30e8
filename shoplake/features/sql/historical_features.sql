-- uses: backfill_customer_stats, backfill_customer_behavior
SELECT order_id, o.customer_id, order_date AS event_timestamp, stats.*, behavior.*
FROM raw_orders o
LEFT JOIN LATERAL (
    SELECT total_orders, lifetime_value, days_since_last_order, is_premium
    FROM backfill_customer_stats h
    WHERE h.customer_id = o.customer_id
        AND h.event_timestamp BETWEEN order_date - INTERVAL 30 DAYS AND order_date
    ORDER BY h.event_timestamp DESC LIMIT 1
) stats ON true
LEFT JOIN LATERAL (
    SELECT support_tickets, page_views_30d
    FROM backfill_customer_behavior h
    WHERE h.customer_id = o.customer_id
        AND h.event_timestamp BETWEEN order_date - INTERVAL 14 DAYS AND order_date
    ORDER BY h.event_timestamp DESC LIMIT 1
) behavior ON true
