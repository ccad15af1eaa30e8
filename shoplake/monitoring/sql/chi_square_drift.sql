-- uses: fulfilment_samples as samples, two_sample_statistics
SELECT column_name, baseline_rows, current_rows, categories, pearson AS statistic,
       pearson_p_value AS p_value, pearson_p_value < 0.05 AS drifted
FROM two_sample_statistics
