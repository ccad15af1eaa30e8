SELECT evaluated_at, count(DISTINCT series_id) AS series_count
FROM generate_series(TIMESTAMP '2024-02-29 23:45:00', TIMESTAMP '2024-03-01', INTERVAL 30 SECONDS)
    instants(evaluated_at)
LEFT JOIN (SELECT * FROM metric_samples WHERE metric = 'up')
    ON sampled_at BETWEEN evaluated_at - INTERVAL 5 MINUTES AND evaluated_at
GROUP BY evaluated_at
