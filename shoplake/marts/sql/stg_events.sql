SELECT event_id, customer_id, event_type, event_ts
FROM raw_events
