"""Command-line interface for running scheduled jobs on a lake and queries on a data directory."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace as Arguments
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoplake.errors import ShoplakeError
from shoplake.features.offline import OfflineStore
from shoplake.features.online import OnlineStore
from shoplake.features.views import VIEWS
from shoplake.ingest.full import full_refresh
from shoplake.marts.stored import StoredMarts
from shoplake.ml.runs import TrainingLog
from shoplake.operators.rows import create_literal_df, table_row_counts
from shoplake.plans.build import build_and_test
from shoplake.plans.daily import run_daily, summarize_outputs
from shoplake.plans.monitor import monitor
from shoplake.plans.publish import publish_and_train, retrain
from shoplake.quality.rules import MART_SUITES
from shoplake.quality.snapshots import validate_snapshots
from shoplake.reports.adhoc import run_sql
from shoplake.session import build_session
from shoplake.sources import TableSource
from shoplake.sources.catalog import CatalogTables, list_tables
from shoplake.sources.jdbc import Database
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import LandedFiles

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "marts",
    "reports",
    "features",
    "ml",
    "quality",
    "monitoring",
    "metrics",
    "streaming",
)

# Keyword-only query parameter types that are exposed as CLI options, mapped to their parsers.
_OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping[str, Any] | None: json.loads,
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"shoplake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save its result, and return the exit status."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoplake").setLevel(logging.INFO)
    try:
        result = arguments.run(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except ShoplakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)
    return 0


def _ingest(lake: Lake, arguments: Arguments) -> DataFrame:
    """Run a full refresh of the raw tables from files, a database or another namespace."""
    return table_row_counts(
        full_refresh(_create_table_source(lake, arguments), lake.raw)
    )


def _daily(lake: Lake, arguments: Arguments) -> DataFrame:
    """Check the raw tables, build and test the marts, publish features, train and score."""
    run_daily(
        lake,
        _create_table_source(lake, arguments),
        arguments.snapshot_date,
        arguments.retry_seconds,
    )
    return summarize_outputs(lake)


def _build(lake: Lake, arguments: Arguments) -> DataFrame:
    """Rebuild and test the staging tables and marts."""
    return build_and_test(
        lake, _create_table_source(lake, arguments), arguments.snapshot_date
    )


def _publish_and_train(lake: Lake, _: Arguments) -> DataFrame:
    """Publish the feature views and train the serving model from the stored marts."""
    return TrainingLog(lake).run(publish_and_train(lake).run_id)


def _retrain(lake: Lake, _: Arguments) -> DataFrame:
    """Train and serve a larger random forest on a stratified split of the stored training mart."""
    return retrain(lake).per_label()


def _materialize(lake: Lake, arguments: Arguments) -> DataFrame:
    """Materialize the published features or their history into the online store."""
    offline = OfflineStore(lake)
    online = OnlineStore(lake)
    for view in VIEWS:
        source = None if arguments.from_history else offline.published(view)
        online.materialize(view, arguments.until, source=source)
    return table_row_counts({view.name: online.latest(view) for view in VIEWS})


def _validate(lake: Lake, _: Arguments) -> DataFrame:
    """Export the stored customer and training marts as CSV and run their expectation suites."""
    marts = {name: lake.analytics.table(name).read() for name in MART_SUITES}
    return validate_snapshots(lake, marts)


def _monitor(lake: Lake, _: Arguments) -> DataFrame:
    """Profile the exported scores and report their drift."""
    return monitor(lake)


def _sql(lake: Lake, arguments: Arguments) -> DataFrame:
    """Run a SQL statement against the stored tables, marts (by short name) and views."""
    lake.attach()
    return run_sql(StoredMarts(lake), arguments.statement, arguments.parameters)


def _export(lake: Lake, arguments: Arguments) -> DataFrame:
    """Copy the staging tables and marts to a namespace in the deployment's catalog."""
    lake.analytics.copy_to(arguments.to)
    return list_tables(lake.spark, [arguments.to])


def _unused_folders(lake: Lake, _: Arguments) -> DataFrame:
    """List folders of superseded table versions, which can be expired once no reader uses them."""
    unused = [
        (table.name, path)
        for table in lake.stored_tables()
        for path in table.unused_folders()
    ]
    return create_literal_df(lake.spark, unused, "table_name string, folder string")


def _tables(lake: Lake, _: Arguments) -> DataFrame:
    """List the catalog's namespaces and tables."""
    lake.attach()
    return list_tables(lake.spark)


def _create_table_source(lake: Lake, arguments: Arguments) -> TableSource:
    if arguments.data:
        return LandedFiles(lake.spark, arguments.data)
    if arguments.database:
        return Database(
            lake.spark, **json.loads(arguments.database.read_text(encoding="utf-8"))
        )
    lake.attach()
    return CatalogTables(lake.spark, arguments.namespace)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(
        name: str, job: Callable[[Lake, Arguments], DataFrame]
    ) -> argparse.ArgumentParser:
        command = _add_command(commands.add_parser, name, job)
        command.add_argument(
            "--lake-dir", required=True, help="root folder of the stored outputs"
        )
        command.set_defaults(
            run=lambda spark, arguments: job(Lake(spark, arguments.lake_dir), arguments)
        )
        return command

    ingest = add_job("ingest", _ingest)
    daily = add_job("daily", _daily)
    build = add_job("build", _build)
    for command in (ingest, daily, build):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="folder of raw_NAME.parquet tables")
        source.add_argument(
            "--database", type=Path, help="JSON file with url and properties"
        )
        source.add_argument("--namespace", help="catalog namespace, such as retail_raw")
    for command in (daily, build):
        command.add_argument("--snapshot-date", type=date.fromisoformat, required=True)
    daily.add_argument(
        "--retry-seconds", type=float, default=300, help="wait before a retry"
    )

    add_job("publish-and-train", _publish_and_train)
    add_job("retrain", _retrain)
    materialize = add_job("materialize", _materialize)
    materialize.add_argument("--until", type=datetime.fromisoformat, required=True)
    materialize.add_argument("--from-history", action="store_true")
    add_job("validate", _validate)
    add_job("monitor", _monitor)
    sql = add_job("sql", _sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters", type=json.loads, help="values of :name markers, as JSON"
    )
    add_job("tables", _tables)
    add_job("export", _export).add_argument(
        "--to", required=True, metavar="CATALOG.NAMESPACE"
    )
    add_job("unused-folders", _unused_folders)

    query = commands.add_parser("query", help="Run one query over a data folder.")
    queries = query.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        _add_query_options(_add_command(queries.add_parser, name, function), function)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = add_parser(name, help=summary, description=description)
    command.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    command.add_argument(
        "--save", metavar="FOLDER", help="new Parquet folder for the result"
    )
    return command


def _add_query_options(
    command: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    command.add_argument(
        "--data", required=True, help="folder of NAME.parquet data sets"
    )
    options = [
        parameter
        for parameter in inspect.signature(query).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _OPTION_TYPES
    ]
    for option in options:
        flag = "--" + option.name.replace("_", "-")
        command.add_argument(
            flag, type=_OPTION_TYPES[option.annotation], default=option.default
        )

    def run(spark: SparkSession, arguments: Arguments) -> DataFrame:
        kwargs = {option.name: getattr(arguments, option.name) for option in options}
        return query(spark, arguments.data, **kwargs)

    command.set_defaults(run=run)
