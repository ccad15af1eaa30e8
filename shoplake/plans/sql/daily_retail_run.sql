-- uses: table_row_counts, customer_behavior
SELECT 'staging' AS layer, 'stg_' || table_name AS output_name, row_count FROM table_row_counts
UNION ALL SELECT 'mart', 'customer_360', count(*) FROM raw_customers
UNION ALL SELECT 'mart', 'customer_behavior', count(*) FROM customer_behavior
UNION ALL SELECT 'mart', 'product_performance', count(*) FROM raw_products
UNION ALL SELECT 'mart', 'churn_training_dataset', count(*) FROM raw_customers
UNION ALL SELECT 'feature', 'customer_stats', count(*) FROM raw_customers
UNION ALL SELECT 'feature', 'customer_behavior', count(*) FROM customer_behavior
UNION ALL SELECT 'feature', 'product_stats', count(*) FROM raw_products
UNION ALL SELECT 'model', 'scored_dataset', count(age) FROM raw_customers
