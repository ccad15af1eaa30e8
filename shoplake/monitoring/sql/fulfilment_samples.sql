SELECT column_name, moment < TIMESTAMP '2024-01-01' AS in_baseline, value
FROM (
    SELECT 'payment_method', paid_at, payment_method FROM raw_payments
    UNION ALL SELECT 'payment_status', paid_at, payment_status FROM raw_payments
    UNION ALL SELECT 'carrier', shipped_at, carrier FROM raw_shipments
) cells(column_name, moment, value)
WHERE moment IS NOT NULL
