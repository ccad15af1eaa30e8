SELECT DISTINCT ON (series_id, step_start)
    series_id, time_bucket(INTERVAL 30 SECONDS, sampled_at) AS step_start, sample_value
FROM metric_samples
WHERE metric = 'prometheus_tsdb_head_series' AND isfinite(sample_value)
    AND sampled_at >= TIMESTAMP '2024-02-29 23:45:00' AND sampled_at < TIMESTAMP '2024-03-01'
ORDER BY sampled_at DESC, sample_value DESC
