"""Data quality: constraints that can block a job, and report-only expectation suites."""
