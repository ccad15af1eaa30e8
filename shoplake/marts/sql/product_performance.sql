-- uses: stg_products, product_sales_view
SELECT
    stg_products.*,
    times_ordered,
    ifnull(units_sold, 0) AS units_sold,
    ifnull(revenue, 0)::DOUBLE AS revenue,
    TIMESTAMP '2024-03-01' AS event_timestamp
FROM stg_products JOIN product_sales_view USING (product_id)
