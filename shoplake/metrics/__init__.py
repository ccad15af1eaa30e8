"""Queries over scraped service metrics for the operations dashboard."""
