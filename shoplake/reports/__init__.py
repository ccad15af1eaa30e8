"""Analyst and dashboard reports over the source tables and marts."""
