"""CSV snapshots that round-trip losslessly.

Files follow RFC 4180: UTF-8, a header row, and quotes doubled inside quoted fields. Nulls are
written as empty fields and empty strings as ``""``, so the files need no null sentinel.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoplake.sources.files import Location

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Values may contain newlines, so files are not splittable and must be kept small.
ROWS_PER_FILE = 1_000_000


def write_snapshot(df: DataFrame, base_dir: Location, name: str) -> None:
    """Write ``df`` as the snapshot ``name`` under ``base_dir``, overwriting any existing one."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv((base_dir / name).path)


def has_snapshot(base_dir: Location, name: str) -> bool:
    """Return whether the snapshot is complete, based on its ``_SUCCESS`` marker."""
    return (base_dir / name / "_SUCCESS").exists()


def read_snapshot(
    base_dir: Location, pattern: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the snapshots whose names match a glob pattern, without opening any other files.

    The read fails on a malformed row or a header that does not match ``schema``. If no schema is
    given, it is inferred at the cost of a second pass over the data.
    """
    # Spark reads values equal to ``nullValue`` as null, and the default is the empty string. Use a
    # random value that appears in no file, so only unquoted empty fields become null.
    reader = base_dir.spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv((base_dir / pattern).path, schema, inferSchema=schema is None)
