-- uses: predictions
SELECT
    prediction_id,
    row_position,
    if(row_position <= greatest(4, total // 2), 'baseline', 'current') AS batch,
    CASE WHEN isnan(score) THEN NULL WHEN batch = 'current' AND score > 1 THEN 1 ELSE score END
        AS score
FROM (
    SELECT *, row_number() OVER (ORDER BY scored_at, prediction_id) AS row_position,
           count(*) OVER () AS total
    FROM predictions
)
