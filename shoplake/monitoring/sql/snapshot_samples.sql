-- uses: churn_training_dataset
WITH earlier AS (
    SELECT
        age, ordered.*,
        (SELECT count(*) FROM raw_events
         WHERE customer_id = c.customer_id AND event_ts < cutoff AND event_type = 'page_view')
            AS page_views_30d,
        (SELECT count(*) FROM raw_support_tickets
         WHERE customer_id = c.customer_id AND created_at < cutoff) AS support_tickets
    FROM (SELECT *, DATE '2024-01-01' AS cutoff FROM raw_customers) c,
    LATERAL (
        SELECT
            count(*) AS total_orders,
            ifnull(sum(total_amount) FILTER (status = 'completed'), 0)::DOUBLE AS lifetime_value,
            ifnull(avg(total_amount) FILTER (status = 'completed'), 0) AS avg_order_value,
            ifnull(min(cutoff - order_date::DATE), 999) AS days_since_last_order,
            count(*) FILTER (status = 'returned') / greatest(count(*), 1) AS return_rate
        FROM raw_orders WHERE customer_id = c.customer_id AND order_date < cutoff
    ) ordered
), snapshots AS (
    SELECT *, true AS in_baseline,
           (days_since_last_order > 35 OR support_tickets >= 2 OR return_rate >= 0.3)::INT
               AS churn_label
    FROM earlier
    UNION ALL BY NAME
    SELECT *, false AS in_baseline FROM churn_training_dataset
)
SELECT column_name, in_baseline, round(raw_value::DECIMAL(28, 9), 6)::DOUBLE AS value
FROM snapshots
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    age, total_orders, lifetime_value, avg_order_value, days_since_last_order,
    page_views_30d, support_tickets, return_rate, churn_label
))
