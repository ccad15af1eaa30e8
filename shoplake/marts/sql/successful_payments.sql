SELECT customer_id, count(*) AS successful_payments
FROM raw_orders JOIN raw_payments USING (order_id)
WHERE payment_status = 'captured'
GROUP BY customer_id
