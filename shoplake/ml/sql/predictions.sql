SELECT DISTINCT *, ifnull(isfinite(score) AND outcome IN (0, 1), false) AS usable
FROM prediction_log
