SELECT product_id, name, category, unit_price::DOUBLE AS unit_price, stock_qty
FROM raw_products
