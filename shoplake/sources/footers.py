"""Read, merge and validate the schemas in Parquet footers, independent of any read schema."""

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame

from shoplake.errors import SchemaError
from shoplake.sources.schemas import Columns, compatible_types

FOOTER_READERS = 64

# Cache of Spark column types by Parquet schema, since inferring them triggers a Spark job.
_COLUMNS_BY_SCHEMA: dict[str, Columns] = {}


def read_file_schemas(df: DataFrame) -> dict[str, Columns]:
    """Return the distinct schemas of ``df``'s input files, each keyed by the first file using it.

    Footers are read on the driver with Spark's bundled Parquet library, using the session's
    endpoints and credentials. Row data and statistics are skipped.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(spark._jvm, "java.net.URI")
    read_footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    converter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    metadata_filter = converter.SKIP_ROW_GROUPS

    def read_schema(file: str) -> str:
        footer = read_footer(hadoop_conf, path_cls(uri_cls(file)), metadata_filter)
        return footer.getFileMetaData().getSchema().toString()

    sample_files = {read_schema(file): file for file in files[:1]}
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        for file, schema in zip(
            files[1:], pool.map(read_schema, files[1:]), strict=True
        ):
            sample_files.setdefault(schema, file)
    for schema in sample_files.keys() - _COLUMNS_BY_SCHEMA.keys():
        _COLUMNS_BY_SCHEMA[schema] = dict(
            spark.read.parquet(unquote(sample_files[schema])).dtypes
        )
    return {file: _COLUMNS_BY_SCHEMA[schema] for schema, file in sample_files.items()}


def merge_schemas(schemas: Mapping[str, Columns]) -> Columns:
    """Merge schemas, keeping columns in first-seen order and using the widest type for each."""
    merged: dict[str, str] = {}
    for columns in schemas.values():
        for name, dtype in columns.items():
            if merged.get(name, dtype) in compatible_types(dtype):
                merged[name] = dtype
    return merged


def require_declared_columns(
    schemas: Mapping[str, Columns],
    expected_schema: Columns,
    optional: Collection[str] = (),
) -> None:
    """Raise ``SchemaError`` if any file lacks a required column or has an incompatible type."""
    for file, columns in schemas.items():
        for name, expected in expected_schema.items():
            actual = columns.get(name, expected if name in optional else "missing")
            if actual not in compatible_types(expected):
                raise SchemaError(
                    f"In {file}, column {name} is {actual}, but should be {expected}"
                )
