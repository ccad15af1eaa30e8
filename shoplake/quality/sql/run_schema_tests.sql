-- uses: customer_360
SELECT 'customer_360' AS table_name, column_name, constraint_type,
       (SELECT count(*) FROM customer_360) AS checked_rows, failures, failing_rows,
       failures = 0 AS passed
FROM (
    SELECT 'customer_id', 'not_null', count(*), count(*) FROM customer_360
    WHERE customer_id IS NULL
    UNION ALL
    SELECT 'total_orders', 'not_null', count(*), count(*) FROM customer_360
    WHERE total_orders IS NULL
    UNION ALL
    SELECT 'lifetime_value', 'not_null', count(*), count(*) FROM customer_360
    WHERE lifetime_value IS NULL
    UNION ALL
    SELECT 'customer_id', 'unique', count(DISTINCT customer_id), count(*) FROM customer_360
    WHERE customer_id IN (SELECT customer_id FROM customer_360 GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'churn_label', 'accepted_values', count(DISTINCT churn_label), count(*) FROM customer_360
    WHERE churn_label NOT IN (0, 1)
) tests(column_name, constraint_type, failures, failing_rows)
