-- uses: churn_training_dataset, materialize_online_features as served
SELECT
    feature_name,
    count(*) - count(held) AS not_served,
    count(held) FILTER (trained IS NOT DISTINCT FROM online OR abs(trained - online) <= 1e-6)
        AS agreeing,
    count(held) - agreeing AS differing
FROM churn_training_dataset t
LEFT JOIN served s ON s.view_name = 'customer_stats' AND s.entity_id = customer_id
LEFT JOIN served b ON b.view_name = 'customer_behavior' AND b.entity_id = customer_id,
LATERAL (
    VALUES
        ('age', s.entity_id, t.age, s.age),
        ('total_orders', s.entity_id, t.total_orders, s.total_orders),
        ('lifetime_value', s.entity_id, t.lifetime_value, s.lifetime_value),
        ('avg_order_value', s.entity_id, t.avg_order_value, s.avg_order_value),
        ('days_since_last_order', s.entity_id, t.days_since_last_order, s.days_since_last_order),
        ('page_views_30d', b.entity_id, t.page_views_30d, b.page_views_30d),
        ('support_tickets', b.entity_id, t.support_tickets, b.support_tickets)
) compared(feature_name, held, trained, online)
GROUP BY feature_name
