SELECT
    unnest(['event_type', 'country', 'is_premium']) AS column_name,
    event_ts < TIMESTAMP '2024-01-01' AS in_baseline,
    unnest([event_type, country, is_premium::VARCHAR]) AS value
FROM raw_events LEFT JOIN raw_customers USING (customer_id)
WHERE event_ts IS NOT NULL
