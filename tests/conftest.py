"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoplake.ml.queries import train_and_score_customers
from shoplake.session import build_session
from shoplake.sources.lake import Lake
from tests.messy_shop import generate_messy_datasets
from tests.support import make_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # As on a cluster, executors cannot import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset with 1,200 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the sample dataset with 120 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the sample dataset with 12,000 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small dataset of ties, nulls, hot keys and boundary values and return its path."""
    return make_data_dir(
        tmp_path_factory.mktemp("messy"), **generate_messy_datasets(seed=1)
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def trained_lake(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Lake:
    """Return a lake containing a model trained on the sample dataset and its exported scores."""
    lake_dir = str(tmp_path_factory.mktemp("trained"))
    train_and_score_customers(spark, sample_dir, lake_dir=lake_dir)
    return Lake(spark, lake_dir)
