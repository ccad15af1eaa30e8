-- uses: two_sample_statistics
SELECT
    *,
    avg(drifted::INT) OVER () AS drifted_share,
    avg(drifted::INT) OVER () >= 0.5 AS dataset_drifted
FROM (
    SELECT
        column_name,
        baseline_rows,
        current_rows,
        CASE
            WHEN baseline_rows > 1000 THEN if(categories > 5, 'wasserstein', 'jensen_shannon')
            WHEN categories > 5 THEN 'ks'
            WHEN categories = 2 THEN 'proportion'
            ELSE 'chi_square'
        END AS method,
        CASE method
            WHEN 'wasserstein' THEN scaled_area
            WHEN 'jensen_shannon' THEN jensen_shannon
            WHEN 'ks' THEN ks_p_value
            ELSE pearson_p_value
        END AS score,
        if(baseline_rows > 1000, 0.1, 0.05)::DOUBLE AS threshold,
        ifnull(if(baseline_rows > 1000, score >= threshold, score < threshold), false) AS drifted
    FROM two_sample_statistics
)
