-- uses: customer_360 as previous, apply_order_changes as raw_orders, customer_360 as rebuilt
-- The mart is rebuilt on the merged orders, with recency taken from the new snapshot date.
SELECT
    customer_id, r.total_orders, r.lifetime_value, r.avg_order_value,
    recency AS days_since_last_order, r.return_rate, r.successful_payments,
    (recency > 35 OR r.support_tickets >= 2 OR r.return_rate >= 0.3)::INT AS churn_label,
    previous.churn_label AS previous_churn_label
FROM rebuilt r
JOIN previous USING (customer_id),
LATERAL (
    SELECT ifnull(DATE '2024-03-10' - max(order_date)::DATE, 999) AS recency
    FROM raw_orders o WHERE o.customer_id = r.customer_id
)
