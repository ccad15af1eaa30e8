-- uses: snapshot_samples as samples, drift_verdicts
SELECT * FROM drift_verdicts
