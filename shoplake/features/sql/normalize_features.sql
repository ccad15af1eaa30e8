-- uses: feature_values
WITH fitted AS (
    SELECT feature_name, avg(raw_value) AS mean, stddev_pop(raw_value) AS deviation,
           min(raw_value) AS low, max(raw_value) AS high
    FROM feature_values JOIN raw_customers USING (customer_id)
    WHERE signup_date < DATE '2023-01-01'
    GROUP BY feature_name
)
SELECT
    customer_id,
    feature_name,
    raw_value,
    if(low = high, 0 * abs(raw_value), (raw_value - mean) / deviation) AS z_score,
    if(low = high, 0 * abs(raw_value), (raw_value - low) / (high - low)) AS min_max
FROM feature_values LEFT JOIN fitted USING (feature_name)
