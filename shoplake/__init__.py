"""Retail analytics and churn modelling as plain Spark jobs."""

__version__ = "0.1.0"
