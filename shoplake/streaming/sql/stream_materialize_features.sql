SELECT DISTINCT ON (customer_id)
    customer_id, scored_at AS event_timestamp, prediction_id, run_name,
    if(isnan(score), NULL, score) AS score
FROM prediction_log
WHERE customer_id IS NOT NULL
ORDER BY scored_at DESC, prediction_id DESC
