-- uses: customer_360, order_ops_overview
SELECT country, count(*) AS customers, sum(lifetime_value) AS lifetime_value,
       sum(failed)::BIGINT AS failed_orders
FROM customer_360 c,
LATERAL (
    SELECT count(DISTINCT order_id) AS failed
    FROM order_ops_overview WHERE customer_id = c.customer_id AND payment_status = 'failed'
)
WHERE churn_label = 1 AND total_orders >= 3
GROUP BY country
