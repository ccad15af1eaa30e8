"""Table profiling and drift detection between baseline and current batches."""
