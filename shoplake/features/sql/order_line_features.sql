-- uses: backfill_product_stats, backfill_customer_stats
SELECT item_id, line.product_id, o.customer_id, order_date AS event_timestamp,
       line.unit_price::DOUBLE AS unit_price, product.*, buyer.*
FROM raw_order_items line
LEFT JOIN raw_orders o USING (order_id)
LEFT JOIN LATERAL (
    SELECT h.unit_price AS product_stats__unit_price, units_sold, revenue
    FROM backfill_product_stats h
    WHERE h.product_id = line.product_id
        AND h.event_timestamp BETWEEN order_date - INTERVAL 7 DAYS AND order_date
    ORDER BY h.event_timestamp DESC LIMIT 1
) product ON true
LEFT JOIN LATERAL (
    SELECT total_orders, avg_order_value
    FROM backfill_customer_stats h
    WHERE h.customer_id = o.customer_id
        AND h.event_timestamp BETWEEN order_date - INTERVAL 30 DAYS AND order_date
    ORDER BY h.event_timestamp DESC LIMIT 1
) buyer ON true
