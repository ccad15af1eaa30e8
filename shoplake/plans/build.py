"""Rebuilding the staging tables and marts, and the tests that must pass before they are used."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.errors import BuildError
from shoplake.marts.behavior import customer_behavior
from shoplake.marts.customers import churn_training_dataset, customer_360
from shoplake.marts.products import product_performance
from shoplake.marts.staging import STAGED_TABLES, STAGING_PREFIX, stage_table
from shoplake.operators.rows import create_literal_df, union_all
from shoplake.quality.constraints import audit
from shoplake.quality.rules import MART_TESTS
from shoplake.session import run_concurrently
from shoplake.sources import TableSource
from shoplake.sources.lake import Lake

STAGING_TABLES = tuple(STAGING_PREFIX + table for table in STAGED_TABLES)
MARTS = (
    "customer_360",
    "customer_behavior",
    "product_performance",
    "churn_training_dataset",
)

RESULTS_TABLE = "build_results"
_RESULTS_SCHEMA = "node_type string, node_name string, row_count bigint, status string"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Model:
    """A table that ``select`` computes from the stored tables named in ``inputs``."""

    name: str
    select: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()


def build_and_test(lake: Lake, source: TableSource, snapshot_date: date) -> DataFrame:
    """Replace all staging tables and marts, test the customer mart, and store what happened.

    A model that fails keeps its previous table, and whatever depends on it is skipped. The result
    has a row per model, with its stored rows, and per test, with its failures. It is stored before
    a ``BuildError`` reports any model or test that failed.
    """
    analytics = lake.analytics
    built: dict[str, DataFrame] = {}
    errors: list[Exception] = []

    def build(model: _Model) -> tuple:
        if not all(name in built for name in model.inputs):
            return "model", model.name, None, "skipped"
        try:
            rows = model.select(*(built[name] for name in model.inputs))
            built[model.name] = analytics.table(model.name).replace(rows)
        except Exception as error:
            logger.exception("Could not build %s", model.name)
            errors.append(error)
            return "model", model.name, None, "error"
        return "model", model.name, built[model.name].count(), "success"

    outcomes = []
    for layer in _model_layers(source, snapshot_date):
        outcomes += run_concurrently(lake.spark, build, layer)
    results = union_all(
        [
            create_literal_df(lake.spark, outcomes, _RESULTS_SCHEMA),
            _run_tests(lake, built),
        ]
    )
    return _store_and_check_results(lake, results, next(iter(errors), None))


def run_mart_tests(lake: Lake) -> DataFrame:
    """Only test the stored customer mart; store the results and raise if a test failed."""
    stored = {"customer_360": lake.analytics.table("customer_360").read()}
    return _store_and_check_results(lake, _run_tests(lake, stored))


def _model_layers(source: TableSource, snapshot_date: date) -> list[list[_Model]]:
    """The models in dependency order. Those of one layer are built at the same time."""

    def staged(table: str) -> DataFrame:
        return stage_table(table, source.read(table))

    def mart(select: Callable[..., DataFrame], *inputs: str) -> _Model:
        return _Model(
            select.__name__, partial(select, snapshot_date=snapshot_date), inputs
        )

    facts = ("stg_orders", "stg_payments", "stg_support_tickets", "customer_behavior")
    return [
        [
            _Model(STAGING_PREFIX + table, partial(staged, table))
            for table in STAGED_TABLES
        ],
        [
            mart(customer_behavior, "stg_events"),
            mart(product_performance, "stg_products", "stg_order_items"),
        ],
        [mart(customer_360, "stg_customers", *facts)],
        [_Model("churn_training_dataset", churn_training_dataset, ("customer_360",))],
    ]


def _run_tests(lake: Lake, built: Mapping[str, DataFrame]) -> DataFrame:
    if any(test.table not in built for test in MART_TESTS):
        skipped = [
            ("test", f"{test.kind}_{test.column}", None, "skipped")
            for test in MART_TESTS
        ]
        return create_literal_df(lake.spark, skipped, _RESULTS_SCHEMA)
    return audit(built, MART_TESTS).select(
        F.lit("test").alias("node_type"),
        F.concat_ws("_", "constraint_type", "column_name").alias("node_name"),
        F.col("failures").alias("row_count"),
        F.when(F.col("passed"), "pass").otherwise("fail").alias("status"),
    )


def _store_and_check_results(
    lake: Lake, results: DataFrame, cause: Exception | None = None
) -> DataFrame:
    stored = lake.quality.table(RESULTS_TABLE).append_run(results)
    failed = (
        stored.filter(F.col("status").isin("error", "fail"))
        .select("node_name")
        .collect()
    )
    if failed:
        raise BuildError(
            f"Failed: {', '.join(sorted(name for (name,) in failed))}"
        ) from cause
    return stored
