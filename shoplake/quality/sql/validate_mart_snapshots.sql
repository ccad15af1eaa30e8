-- uses: customer_360
-- The training mart is cut from the customer mart, so both suites see the same values.
SELECT unnest(['customer_360_suite', 'churn_training_suite']) AS suite_name, *,
       unexpected_count = 0 AS success
FROM (
    SELECT 'customer_id', 'not_null', count(*), count(*) FILTER (customer_id IS NULL)
    FROM customer_360
    UNION ALL
    SELECT 'total_orders', 'between', count(*), count(*) FILTER (total_orders < 0)
    FROM customer_360
    UNION ALL
    SELECT 'lifetime_value', 'between', count(*), count(*) FILTER (lifetime_value < 0)
    FROM customer_360
    UNION ALL
    SELECT 'churn_label', 'in_set', count(*), count(*) FILTER (churn_label NOT IN (0, 1))
    FROM customer_360
) rules(column_name, expectation, element_count, unexpected_count)
