WITH dated AS (
    SELECT *, order_date < TIMESTAMP '2024-01-01' AS in_baseline
    FROM raw_orders LEFT JOIN raw_customers USING (customer_id)
    WHERE order_date IS NOT NULL
), numbers AS (
    SELECT unnest(['total_amount', 'age']) AS column_name, in_baseline,
           unnest([(100 * total_amount)::BIGINT, age]) AS number
    FROM dated
), buckets AS (
    SELECT column_name, in_baseline, least(
        9,
        10 * (number - min(number) OVER w) // greatest(max(number) OVER w - min(number) OVER w, 1)
    )::VARCHAR AS bucket
    FROM numbers
    WHERE number IS NOT NULL
    WINDOW w AS (PARTITION BY column_name)
    UNION ALL
    SELECT unnest(['status', 'country']), in_baseline, unnest([status, country]) FROM dated
)
SELECT
    column_name,
    bucket,
    count(*) FILTER (in_baseline) AS baseline_count,
    count(*) FILTER (NOT in_baseline) AS current_count,
    baseline_count / nullif(sum(baseline_count) OVER w, 0) AS baseline_share,
    current_count / nullif(sum(current_count) OVER w, 0) AS current_share
FROM buckets
WHERE bucket IS NOT NULL
GROUP BY column_name, bucket
WINDOW w AS (PARTITION BY column_name)
