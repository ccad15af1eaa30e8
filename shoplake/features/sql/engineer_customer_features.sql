-- uses: customer_360
SELECT
    customer_id, age, country, is_premium, total_orders, lifetime_value, days_since_last_order,
    avg_order_value, event_timestamp,
    CASE WHEN lifetime_value > -1 THEN ln(1 + lifetime_value) END AS log_lifetime_value,
    ln(1 + total_orders) AS log_total_orders,
    CASE
        WHEN days_since_last_order > 30 THEN 'lapsed'
        WHEN days_since_last_order > 7 THEN 'active'
        ELSE 'recent'
    END AS recency_bucket
FROM customer_360
