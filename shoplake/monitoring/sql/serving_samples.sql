-- uses: feature_values
WITH tensors AS (
    SELECT inputs -> 0 AS tensor, json_extract(inputs, '$[0].data[*]') AS instances
    FROM (
        SELECT DISTINCT request_id, if(json_valid(payload), payload, NULL) -> 'inputs' AS inputs
        FROM inference_requests
    )
    WHERE json_array_length(inputs) = 1
), sent AS (
    SELECT unnest(instances)::DOUBLE[] AS numbers
    FROM tensors
    WHERE (tensor ->> 'datatype') = 'FP64'
        AND (tensor ->> 'shape') = '[' || len(instances) || ',8]'
        AND list_bool_and([regexp_full_match(item, '\[([-+.0-9eE]+,){7}[-+.0-9eE]+\]')
                           FOR item IN instances])
)
SELECT column_name, in_baseline, round(raw_value::DECIMAL(28, 9), 6)::DOUBLE AS value
FROM (
    SELECT feature_name AS column_name, true AS in_baseline, raw_value FROM feature_values
    UNION ALL
    SELECT
        unnest(['age', 'total_orders', 'lifetime_value', 'avg_order_value', 'days_since_last_order',
                'page_views_30d', 'support_tickets', 'return_rate']),
        false,
        unnest(numbers)
    FROM sent
)
