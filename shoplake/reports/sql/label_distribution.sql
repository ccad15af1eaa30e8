-- uses: churn_training_dataset
SELECT churn_label, count(*) AS row_count
FROM churn_training_dataset
GROUP BY churn_label
