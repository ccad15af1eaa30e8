"""Shared job defaults. Each can be overridden through job parameters."""

from datetime import date

# Recency and the churn label are computed relative to the snapshot date. It is never read from
# the system clock, so reruns for the same date produce the same tables.
SNAPSHOT_DATE = date(2024, 3, 1)

# Seed for all random splits and random forests.
SEED = 42
