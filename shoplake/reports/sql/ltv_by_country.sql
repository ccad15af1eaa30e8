-- uses: customer_360
SELECT
    country,
    customers,
    cents / (100 * customers) AS avg_ltv,
    (round(cents / customers)::BIGINT * 0.01)::DECIMAL(20, 2) AS avg_ltv_rounded
FROM (
    SELECT country, count(*) AS customers, sum(round(100 * lifetime_value)) AS cents
    FROM customer_360
    GROUP BY country
)
ORDER BY avg_ltv DESC
