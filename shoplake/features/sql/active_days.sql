SELECT DISTINCT customer_id, event_ts::DATE AS activity_date
FROM raw_events
WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
