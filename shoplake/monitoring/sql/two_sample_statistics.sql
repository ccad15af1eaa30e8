-- Every statistic for each column of a relation samples(column_name, in_baseline, value).
WITH counts AS (
    SELECT column_name, value, try_cast(value AS DOUBLE) AS number,
           count(*) FILTER (in_baseline) AS b, count(*) FILTER (NOT in_baseline) AS c
    FROM samples
    WHERE value IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT
        *,
        sum(b) OVER whole AS n,
        sum(c) OVER whole AS m,
        abs(sum(b) OVER so_far / n - sum(c) OVER so_far / m) AS gap,
        lead(number) OVER so_far - number AS width
    FROM counts
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
), measured AS (
    SELECT
        column_name,
        max(gap) AS largest_gap,
        max(gap) * sqrt(n * m / (n + m)) AS scaled_gap,
        ifnull(sum(gap * width), 0) AS area,
        sum((b - (b + c) * n / (n + m)) ** 2 / ((b + c) * n / (n + m))
            + (c - (b + c) * m / (n + m)) ** 2 / ((b + c) * m / (n + m))) AS pearson,
        sum(if(b > 0, b / n * ln(b / n / ((b / n + c / m) / 2)), 0)
            + if(c > 0, c / m * ln(c / m / ((b / n + c / m) / 2)), 0)) / 2 AS divergence
    FROM steps
    WHERE n > 0 AND m > 0
    GROUP BY column_name, n, m
), sizes AS (
    SELECT
        column_name,
        count(value) FILTER (in_baseline) AS baseline_rows,
        count(value) FILTER (NOT in_baseline) AS current_rows,
        count(DISTINCT value) AS categories,
        stddev_pop(try_cast(value AS DOUBLE)) FILTER (in_baseline) AS deviation
    FROM samples
    GROUP BY column_name
), tails AS (
    SELECT
        *,
        CASE WHEN scaled_gap < 0.05 THEN 1 ELSE 2 * list_sum(
            [(-1) ** (k - 1) * exp(-2 * (k * scaled_gap) ** 2) FOR k IN range(1, 200)]
        ) END AS ks_tail,
        CASE WHEN pearson < 1e-20 THEN 1 ELSE 1 - list_sum([
            exp(((categories - 1) / 2 + k) * ln(pearson / 2) - pearson / 2
                - lgamma((categories + 1) / 2 + k))
            FOR k IN range(pearson::BIGINT + 200)
        ]) END AS pearson_tail
    FROM sizes LEFT JOIN measured USING (column_name)
)
SELECT
    column_name, baseline_rows, current_rows, categories, largest_gap, area, pearson,
    area / greatest(deviation, 0.001) AS scaled_area,
    sqrt(abs(divergence)) AS jensen_shannon,
    if(ks_tail < 1e-9, 0, ks_tail) AS ks_p_value,
    if(pearson_tail < 1e-9, 0, pearson_tail) AS pearson_p_value
FROM tails
