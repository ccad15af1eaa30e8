SELECT shipment_id, order_id, carrier, shipment_status, shipped_at, delivered_at
FROM raw_shipments
