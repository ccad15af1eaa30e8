"""Validate the marts as CSV snapshots, the format that downstream teams consume."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoplake.quality.expectations import ExpectationSuite, validate
from shoplake.quality.rules import MART_SUITES
from shoplake.session import run_concurrently
from shoplake.sources.csv import read_snapshot, write_snapshot
from shoplake.sources.lake import Lake


def validate_snapshots(lake: Lake, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Export each mart to CSV, read it back and run the mart's expectation suite on the result."""

    def round_trip_snapshot(name: str) -> tuple[ExpectationSuite, str, DataFrame]:
        write_snapshot(marts[name], lake.snapshots, name)
        return (
            MART_SUITES[name],
            name,
            read_snapshot(lake.snapshots, name, marts[name].schema),
        )

    return validate(lake, run_concurrently(lake.spark, round_trip_snapshot, marts))
