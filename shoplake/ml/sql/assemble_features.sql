-- uses: churn_training_dataset
SELECT
    customer_id,
    [age, total_orders, lifetime_value, avg_order_value, days_since_last_order,
     page_views_30d, support_tickets, return_rate] AS features,
    churn_label::DOUBLE AS churn_label
FROM churn_training_dataset
WHERE age IS NOT NULL
