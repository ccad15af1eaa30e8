-- uses: churn_training_dataset
SELECT row_number() OVER (ORDER BY customer_id) AS row_position, * EXCLUDE (event_timestamp)
FROM churn_training_dataset
