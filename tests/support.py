"""Helpers for building small inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.sources.schemas import DATASETS, to_ddl


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def append_to_dataset(
    data_dir: Path, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to a dataset. Columns missing from a row are written as null."""
    dataset_dir = data_dir / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(DATASETS[name])))
        rows = pa.Table.from_pylist(list(rows), schema)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    target_path = dataset_dir / f"part-{len(list(dataset_dir.iterdir())):04}.parquet"
    temp_path = dataset_dir / "_draft"
    pq.write_table(rows, temp_path)
    temp_path.rename(target_path)


def make_data_dir(data_dir: Path, **datasets: Iterable[Mapping]) -> str:
    """Create a data directory with the given rows, leaving all other datasets empty."""
    for name in DATASETS:
        append_to_dataset(data_dir, name, datasets.get(name, []))
    return str(data_dir)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect the rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan from ``explain``. It is the final plan if ``df`` was collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert _is_close(got, wanted), f"{got} instead of {wanted}"


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    """Assert that ``result_df`` matches the DuckDB result in column names, types and rows."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(statement))
    assert result_df.dtypes == [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ], f"{result_df.dtypes} instead of {expected.schema}"
    assert_same_rows(
        result_df.collect(), zip(*expected.to_pydict().values(), strict=True)
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.8g}") if isinstance(value, float) else value,
        )
        for value in row
    )
