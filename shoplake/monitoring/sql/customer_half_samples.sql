-- uses: feature_values
SELECT
    feature_name AS column_name,
    row_number() OVER (PARTITION BY feature_name ORDER BY customer_id)
        <= greatest(4, count(*) OVER (PARTITION BY feature_name) // 2) AS in_baseline,
    round(raw_value::DECIMAL(28, 9), 6)::DOUBLE AS value
FROM feature_values
