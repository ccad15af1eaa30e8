-- uses: predictions
SELECT
    {'experiment': experiment, 'run_name': run_name, 'flag': unnest(['prediction', 'outcome'])}
        AS column_name,
    scored_at < TIMESTAMP '2024-02-01' AS in_baseline,
    unnest([if(isfinite(score), (score > 0.5)::INT, NULL), if(outcome IN (0, 1), outcome, NULL)])
        AS value
FROM predictions
