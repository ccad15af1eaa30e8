-- uses: customer_behavior
SELECT * EXCLUDE (event_timestamp) FROM customer_behavior
