-- uses: predictions
-- The rank-sum form: the positives' mid-ranks, less the least they could add up to, over all pairs.
SELECT
    experiment,
    run_name,
    count(*) FILTER (usable AND outcome = 1) AS positives,
    count(*) FILTER (usable AND outcome = 0) AS negatives,
    (sum(mid_rank) FILTER (usable AND outcome = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM predictions
    WINDOW by_score AS (PARTITION BY experiment, run_name, usable ORDER BY score)
)
GROUP BY experiment, run_name
