-- uses: prediction_flag_samples as samples, two_sample_statistics
-- The pooled z is the root of Pearson's statistic, with the sign of the change.
WITH changes AS (
    SELECT column_name,
           avg(value) FILTER (NOT in_baseline) - avg(value) FILTER (in_baseline) AS shift
    FROM samples
    GROUP BY column_name
)
SELECT
    s.column_name.experiment, s.column_name.run_name, s.column_name.flag AS column_name,
    baseline_rows, current_rows, sign(shift) * sqrt(pearson) AS z, pearson_p_value AS p_value,
    pearson_p_value < 0.05 AS drifted
FROM two_sample_statistics s JOIN changes USING (column_name)
