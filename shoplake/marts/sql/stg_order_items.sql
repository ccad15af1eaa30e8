SELECT item_id, order_id, product_id, quantity, unit_price::DOUBLE AS unit_price
FROM raw_order_items
