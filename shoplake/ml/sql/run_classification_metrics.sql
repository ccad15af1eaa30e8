-- uses: predictions
SELECT
    experiment,
    run_name,
    count(*) FILTER (usable AND score > 0.5 AND outcome = 1) AS true_positives,
    count(*) FILTER (usable AND score > 0.5 AND outcome = 0) AS false_positives,
    count(*) FILTER (usable AND score <= 0.5 AND outcome = 1) AS false_negatives,
    count(*) FILTER (usable AND score <= 0.5 AND outcome = 0) AS true_negatives,
    count(*) FILTER (NOT usable) AS skipped,
    avg(((score > 0.5)::INT = outcome)::INT) FILTER (usable) AS accuracy,
    2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1)
        AS f1_score
FROM predictions
GROUP BY experiment, run_name
