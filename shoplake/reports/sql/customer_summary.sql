-- uses: customer_summary_corrected
-- Every order of a customer meets every event of that customer before anything is added up.
WITH inflated AS (
    SELECT
        customer_id,
        sum(if(status = 'completed', ifnull(total_amount, 0), 0)) AS spend,
        count(*) FILTER (event_type = 'support_ticket') AS tickets
    FROM raw_customers
    LEFT JOIN raw_orders USING (customer_id)
    LEFT JOIN raw_events USING (customer_id)
    GROUP BY customer_id
)
SELECT summary.* REPLACE (spend AS total_spend, tickets AS support_tickets)
FROM customer_summary_corrected summary JOIN inflated USING (customer_id)
