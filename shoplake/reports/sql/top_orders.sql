-- uses: order_ops_overview
SELECT
    row_number() OVER (
        ORDER BY total_amount DESC NULLS LAST, order_id,
                 payment_status NULLS LAST, shipment_status NULLS LAST
    )::INT AS place,
    order_id, order_status, payment_status, shipment_status, total_amount
FROM order_ops_overview
QUALIFY place <= 10
