-- uses: event_samples as samples, two_sample_statistics
SELECT column_name, baseline_rows, current_rows, jensen_shannon AS distance,
       jensen_shannon >= 0.1 AS drifted
FROM two_sample_statistics
