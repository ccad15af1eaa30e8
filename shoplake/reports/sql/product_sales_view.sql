SELECT product_id, name, category, sold.*
FROM raw_products p,
LATERAL (
    SELECT
        count(*) AS times_ordered,
        sum(quantity)::BIGINT AS units_sold,
        sum(quantity * line.unit_price::DECIMAL(20, 2)) AS revenue
    FROM raw_order_items line WHERE line.product_id = p.product_id
) sold
