SELECT customer_id, first_name || ' ' || last_name AS full_name, country, age, is_premium,
       ordered.*, visited.*
FROM raw_customers c,
LATERAL (
    SELECT
        count(*) AS total_orders,
        ifnull(sum(if(status = 'completed', total_amount, NULL)), 0) AS total_spend,
        max(order_date) AS last_order_date
    FROM raw_orders WHERE customer_id = c.customer_id
) ordered,
LATERAL (
    SELECT count(*) AS support_tickets
    FROM raw_events WHERE customer_id = c.customer_id AND event_type = 'support_ticket'
) visited
