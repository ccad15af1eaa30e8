WITH readings AS (
    SELECT series_id, sampled_at, max(sample_value) AS reading
    FROM metric_samples
    WHERE metric = 'process_cpu_seconds_total' AND isfinite(sample_value)
    GROUP BY ALL
), windows AS (
    SELECT series_id, sampled_at, list(reading) OVER recent AS v,
           (epoch_us(sampled_at) - epoch_us(min(sampled_at) OVER recent)) / 1e6 AS seconds
    FROM readings
    WINDOW recent AS (PARTITION BY series_id ORDER BY sampled_at RANGE INTERVAL 5 MINUTES PRECEDING)
)
SELECT
    series_id,
    sampled_at,
    len(v) AS sample_count,
    list_sum([if(v[i + 1] < v[i], v[i + 1], v[i + 1] - v[i]) FOR i IN range(1, len(v))]) / seconds
        AS rate
FROM windows
