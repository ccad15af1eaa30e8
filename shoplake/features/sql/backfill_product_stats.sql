WITH sales AS (
    SELECT product_id, order_date, quantity, unit_price::DECIMAL(20, 2) AS charged
    FROM raw_order_items JOIN raw_orders USING (order_id)
    WHERE order_date IS NOT NULL
), stamps AS (
    SELECT DISTINCT product_id, (order_date::DATE + 1)::TIMESTAMP AS event_timestamp FROM sales
)
SELECT
    product_id,
    event_timestamp,
    category,
    unit_price::DOUBLE AS unit_price,
    count(*) AS times_ordered,
    ifnull(sum(quantity), 0)::BIGINT AS units_sold,
    ifnull(sum(quantity * charged), 0)::DOUBLE AS revenue,
    stock_qty::BIGINT AS stock_qty
FROM stamps JOIN raw_products USING (product_id) JOIN sales USING (product_id)
WHERE order_date < event_timestamp
GROUP BY ALL
