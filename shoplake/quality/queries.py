"""Data quality queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import SNAPSHOT_DATE
from shoplake.marts.customers import churn_training_dataset
from shoplake.marts.live import LiveMarts
from shoplake.operators.rows import with_constant_columns, union_all
from shoplake.quality import checks, rules
from shoplake.quality.constraints import Constraint, ForeignKey, audit
from shoplake.quality.expectations import validate
from shoplake.quality.snapshots import validate_snapshots
from shoplake.scratch import checkpointed
from shoplake.session import run_concurrently
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import read_dataset


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows with a null in a column that the marts or the model depend on."""
    failure_dfs = []
    for table, columns in rules.NOT_NULL_COLUMNS.items():
        df = read_dataset(spark, data_dir, table)
        nulls_df = checks.not_null_failures(df, df.columns[0], columns)
        failure_dfs.append(with_constant_columns(nulls_df, table_name=table))
    return union_all(failure_dfs)


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails, orders with multiple payments or shipments, and redelivered changes."""
    failure_dfs = []
    for rule in rules.SOFT_UNIQUE_CONSTRAINTS:
        df = read_dataset(spark, data_dir, rule.table)
        failure_dfs.append(
            _with_table_and_column(rule, checks.unique_failures(df, rule.column))
        )
    return union_all(failure_dfs)


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and priorities that the source database does not allow, with row counts."""
    failure_dfs = []
    for rule in rules.ACCEPTED_VALUES_CONSTRAINTS:
        df = read_dataset(spark, data_dir, rule.table)
        invalid_df = checks.accepted_values_failures(df, rule.column, rule.accepted)
        failure_dfs.append(_with_table_and_column(rule, invalid_df))
    return union_all(failure_dfs)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose foreign key has no matching parent row."""

    def find_orphans(rule: ForeignKey) -> DataFrame:
        child_df, parent_df = (
            read_dataset(spark, data_dir, name) for name in (rule.table, rule.parent)
        )
        orphans_df = checks.orphan_rows(
            child_df, child_df.columns[0], rule.column, parent_df, rule.column
        )
        return _with_table_and_column(rule, orphans_df)

    return union_all(run_concurrently(spark, find_orphans, rules.FOREIGN_KEYS))


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw tables against the source database's key and accepted-values constraints."""
    tables = {
        key.table: read_dataset(spark, data_dir, key.table)
        for key in rules.PRIMARY_KEYS
    }
    return audit(tables, rules.SOURCE_CONSTRAINTS)


def run_schema_tests(
    spark: SparkSession, data_dir: str, *, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Dry-run the customer mart's blocking tests on the input data without overwriting the mart."""
    tested_columns = sorted({test.column for test in rules.MART_TESTS})
    mart_df = (
        LiveMarts(spark, data_dir, snapshot_date).customer_360().select(*tested_columns)
    )
    return audit({"customer_360": checkpointed(mart_df)}, rules.MART_TESTS)


def raw_expectation_suite(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Run one suite of null, range and value rules on orders, order items and predictions."""
    validations = [
        (rules.RAW_SUITE, name, read_dataset(spark, data_dir, name))
        for name in ("raw_orders", "raw_order_items", "prediction_log")
    ]
    return validate(Lake(spark, lake_dir), validations).drop("suite_name")


def validate_mart_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Export the customer and training marts as CSV and run their suites on the exports."""
    mart_df = checkpointed(LiveMarts(spark, data_dir, snapshot_date).customer_360())
    marts = {
        "customer_360": mart_df,
        "churn_training_dataset": churn_training_dataset(mart_df),
    }
    return validate_snapshots(Lake(spark, lake_dir), marts).select(
        "suite_name",
        "column_name",
        "expectation",
        "element_count",
        "unexpected_count",
        "success",
    )


def _with_table_and_column(rule: Constraint, failures_df: DataFrame) -> DataFrame:
    return with_constant_columns(
        failures_df, table_name=rule.table, column_name=rule.column
    )
