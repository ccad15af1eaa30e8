-- uses: customer_360
WITH latest AS (
    SELECT DISTINCT ON (customer_id) customer_id, score
    FROM prediction_log
    WHERE isfinite(score)
    ORDER BY scored_at DESC, prediction_id DESC
)
SELECT
    country,
    count(*) AS customers,
    count(score) AS scored_customers,
    count(*) FILTER (score > 0.5) AS at_risk_customers,
    ifnull(sum(lifetime_value) FILTER (score > 0.5), 0) AS value_at_risk
FROM customer_360 LEFT JOIN latest USING (customer_id)
GROUP BY country
