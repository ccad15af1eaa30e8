WITH counted(table_name, column_name, expectation, element_count, filled, unexpected_count) AS (
    SELECT 'raw_orders', 'customer_id', 'not_null', count(*), count(customer_id),
           count(*) FILTER (customer_id IS NULL) FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'total_amount', 'between', count(*), count(total_amount),
           count(*) FILTER (total_amount < 0) FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'status', 'in_set', count(*), count(status),
           count(*) FILTER (status NOT IN ('completed', 'returned', 'pending')) FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', 'quantity', 'between', count(*), count(quantity),
           count(*) FILTER (quantity < 1) FROM raw_order_items
    UNION ALL
    SELECT 'prediction_log', 'customer_id', 'not_null', count(*), count(customer_id),
           count(*) FILTER (customer_id IS NULL) FROM prediction_log
    UNION ALL
    SELECT 'prediction_log', 'score', 'between', count(*), count(*) FILTER (NOT isnan(score)),
           count(*) FILTER (NOT isnan(score) AND score NOT BETWEEN 0 AND 1) FROM prediction_log
    UNION ALL
    SELECT 'prediction_log', 'outcome', 'in_set', count(*), count(outcome),
           count(*) FILTER (outcome NOT IN (0, 1)) FROM prediction_log
)
SELECT
    table_name, column_name, expectation, element_count,
    element_count - filled AS missing_count,
    unexpected_count,
    unexpected_count / nullif(if(expectation = 'not_null', element_count, filled), 0)
        AS unexpected_share,
    unexpected_count = 0 AS success
FROM counted
