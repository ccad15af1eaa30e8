-- uses: order_stats, successful_payments as payment_counts, ticket_counts, customer_behavior
SELECT
    *,
    (days_since_last_order > 35 OR support_tickets >= 2 OR return_rate >= 0.3)::INT AS churn_label,
    TIMESTAMP '2024-03-01' AS event_timestamp
FROM (
    SELECT
        raw_customers.*,
        ifnull(COLUMNS(['total_orders', 'lifetime_value', 'avg_order_value']), 0),
        ifnull(days_since_last_order, 999) AS days_since_last_order,
        ifnull(COLUMNS(['return_rate', 'successful_payments', 'support_tickets']), 0),
        ifnull(COLUMNS('_30d$|^checkout_rate$'), 0)
    FROM raw_customers
    LEFT JOIN order_stats USING (customer_id)
    LEFT JOIN payment_counts USING (customer_id)
    LEFT JOIN ticket_counts USING (customer_id)
    LEFT JOIN (SELECT * EXCLUDE (support_tickets) FROM customer_behavior) USING (customer_id)
)
