-- uses: backfill_customer_stats, backfill_customer_behavior, backfill_product_stats
WITH stamps(view_name, days_to_live, entity_id, stamp) AS (
    SELECT 'customer_stats', 30, customer_id, event_timestamp
    FROM raw_customers LEFT JOIN backfill_customer_stats USING (customer_id)
    UNION ALL
    SELECT 'customer_behavior', 14, customer_id, event_timestamp
    FROM raw_customers LEFT JOIN backfill_customer_behavior USING (customer_id)
    UNION ALL
    SELECT 'product_stats', 7, product_id, event_timestamp
    FROM raw_products LEFT JOIN backfill_product_stats USING (product_id)
), ages AS (
    SELECT view_name, days_to_live, entity_id,
           DATE '2024-03-01' - (max(stamp) FILTER (stamp <= TIMESTAMP '2024-03-01'))::DATE AS days
    FROM stamps
    GROUP BY ALL
)
SELECT
    view_name,
    count(*) AS entities,
    count(*) FILTER (days <= days_to_live) AS fresh,
    count(*) FILTER (days > days_to_live) AS expired,
    count(*) FILTER (days IS NULL) AS absent
FROM ages
GROUP BY view_name
