SELECT DISTINCT ON (series_id) series_id, sampled_at, sample_value
FROM metric_samples
WHERE metric = 'pg_stat_database_numbackends' AND series_labels.datname = 'retail_db'
    AND sampled_at <= TIMESTAMP '2024-03-01' AND isfinite(sample_value)
ORDER BY sampled_at DESC, sample_value DESC
