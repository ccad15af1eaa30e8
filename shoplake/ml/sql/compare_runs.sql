-- uses: run_classification_metrics, run_roc_auc
SELECT
    experiment, run_name, positives + negatives AS evaluated, accuracy, f1_score, auc,
    first_scored_at, last_scored_at,
    row_number() OVER (
        PARTITION BY experiment ORDER BY round(auc, 9) DESC NULLS LAST, run_name
    )::INT AS place
FROM run_classification_metrics
JOIN run_roc_auc USING (experiment, run_name)
JOIN (
    SELECT experiment, run_name, min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
    FROM prediction_log
    GROUP BY ALL
) USING (experiment, run_name)
