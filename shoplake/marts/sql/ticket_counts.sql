SELECT customer_id, count(*) AS support_tickets
FROM raw_support_tickets
GROUP BY customer_id
