"""Churn model training, evaluation, versioning, run tracking and scoring."""
