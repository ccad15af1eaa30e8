"""Operations dashboard panel queries over the metric samples in a data directory."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoplake.metrics import series
from shoplake.metrics.counters import compute_counter_rates
from shoplake.sources.parquet import read_dataset

DASHBOARD_END = datetime(2024, 3, 1)
DASHBOARD_LENGTH = timedelta(minutes=15)
DASHBOARD_STEP = timedelta(seconds=30)
LOOKBACK = timedelta(minutes=5)


def latest_gauge(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "pg_stat_database_numbackends",
    database: str = "retail_db",
    until: datetime = DASHBOARD_END,
) -> DataFrame:
    """Return the latest finite value per matching series (default: open database connections)."""
    return series.get_latest_values(
        _read_samples(spark, data_dir, metric, {"datname": database}), until
    )


def series_count(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "up",
    until: datetime = DASHBOARD_END,
) -> DataFrame:
    """Count the monitored targets with a sample in the lookback window at each dashboard step."""
    return series.count_active_series(
        _read_samples(spark, data_dir, metric), _dashboard_range(until), LOOKBACK
    )


def counter_rate(
    spark: SparkSession, data_dir: str, *, metric: str = "process_cpu_seconds_total"
) -> DataFrame:
    """Compute the per-second rate over the five minutes up to each sample, handling resets.

    The default metric measures CPU usage.
    """
    return compute_counter_rates(_read_samples(spark, data_dir, metric), LOOKBACK)


def gauge_series(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "prometheus_tsdb_head_series",
    until: datetime = DASHBOARD_END,
) -> DataFrame:
    """Downsample a gauge for charting, keeping the latest value per series and dashboard step."""
    return series.downsample(
        _read_samples(spark, data_dir, metric), _dashboard_range(until)
    )


def _read_samples(
    spark: SparkSession,
    data_dir: str,
    metric: str,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    return series.select_series(
        read_dataset(spark, data_dir, "metric_samples"), metric, labels
    )


def _dashboard_range(until: datetime) -> series.TimeRange:
    return series.TimeRange(until - DASHBOARD_LENGTH, until, DASHBOARD_STEP)
