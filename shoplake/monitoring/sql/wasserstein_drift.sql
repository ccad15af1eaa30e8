-- uses: order_samples as samples, two_sample_statistics
SELECT column_name, baseline_rows, current_rows, area AS distance, scaled_area AS score,
       scaled_area >= 0.1 AS drifted
FROM two_sample_statistics
