"""Reference implementations of the queries in plain DuckDB SQL.

The files are stored next to the queries, as ``<package>/sql/<name>.sql``, and read datasets by name.
They are written for clarity rather than scale, and the tests check the Spark queries against them.
A ``-- uses: a as x, b`` line exposes the results of files a and b as CTEs x and b, in that order.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load(name: str) -> str:
    """Load the statement from the named SQL file, including its dependencies."""
    return with_dependencies(list_sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Return ``statement`` with its dependencies prepended as CTEs."""
    dependencies = [
        entry.split()
        for line in _USES_PATTERN.findall(statement)
        for entry in line.split(",")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{load(tokens[0])}\n)" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
