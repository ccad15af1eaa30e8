-- uses: backfill_customer_stats, backfill_customer_behavior, backfill_product_stats
-- Together the runs cover the time from one time to live before the first end up to the last end.
SELECT DISTINCT ON (view_name, entity_id) * EXCLUDE (days_to_live)
FROM (
    SELECT 30 AS days_to_live, 'customer_stats' AS view_name, * RENAME (customer_id AS entity_id)
    FROM backfill_customer_stats
    UNION ALL BY NAME
    SELECT 14 AS days_to_live, 'customer_behavior' AS view_name, * RENAME (customer_id AS entity_id)
    FROM backfill_customer_behavior
    UNION ALL BY NAME
    SELECT 7 AS days_to_live, 'product_stats' AS view_name, * RENAME (product_id AS entity_id)
    FROM backfill_product_stats
)
WHERE event_timestamp BETWEEN DATE '2024-02-01' - days_to_live AND TIMESTAMP '2024-03-01'
ORDER BY event_timestamp DESC
