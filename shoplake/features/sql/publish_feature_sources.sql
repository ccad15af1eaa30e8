-- uses: customer_360, customer_behavior, product_performance
SELECT 'customer_stats' AS view_name, customer_id AS entity_id, event_timestamp, age::BIGINT AS age,
       country, is_premium, total_orders, lifetime_value, days_since_last_order, avg_order_value
FROM customer_360
UNION ALL BY NAME
SELECT 'customer_behavior' AS view_name, customer_id AS entity_id, event_timestamp,
       page_views_30d, add_to_cart_30d, support_tickets, checkout_rate
FROM customer_behavior
UNION ALL BY NAME
SELECT 'product_stats' AS view_name, product_id AS entity_id, event_timestamp,
       category, unit_price, times_ordered, units_sold, revenue, stock_qty::BIGINT AS stock_qty
FROM product_performance
