"""Scheduled jobs, each orchestrating several steps over the tables stored in a lake."""
