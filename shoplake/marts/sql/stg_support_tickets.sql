SELECT ticket_id, customer_id, priority, status, issue_type, created_at, resolved_at
FROM raw_support_tickets
