-- uses: churn_training_dataset
SELECT customer_id, feature_name, raw_value
FROM churn_training_dataset
UNPIVOT INCLUDE NULLS (raw_value FOR feature_name IN (
    age, total_orders, lifetime_value, avg_order_value, days_since_last_order,
    page_views_30d, support_tickets, return_rate
))
