-- uses: materialize_online_features as served
SELECT ticket_id, customer_id, s.total_orders, s.lifetime_value, b.support_tickets
FROM raw_support_tickets
LEFT JOIN served s ON s.view_name = 'customer_stats' AND s.entity_id = customer_id
LEFT JOIN served b ON b.view_name = 'customer_behavior' AND b.entity_id = customer_id
