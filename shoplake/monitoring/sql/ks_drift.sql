-- uses: customer_half_samples as samples, two_sample_statistics
SELECT column_name, baseline_rows, current_rows, largest_gap AS statistic, ks_p_value AS p_value,
       ks_p_value < 0.05 AS drifted
FROM two_sample_statistics
