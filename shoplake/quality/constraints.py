"""Table constraints, which the lake does not enforce, and an audit that counts their violations."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.rows import with_constant_columns, create_literal_df, union_all
from shoplake.quality import checks
from shoplake.session import run_concurrently

Tables = Mapping[str, DataFrame]

# Above this row count, a parent table has too many keys to join in a few coalesced partitions.
LARGE_PARENT_ROWS = 1_000_000


@dataclass(frozen=True)
class Constraint(ABC):
    """Base class for single-column table constraints."""

    kind: ClassVar[str]
    table: str
    column: str

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the violations as rows of ``failures`` and ``failing_rows`` counts."""

    def settled(self, profile: checks.Census) -> int | None:
        """Return the failure count (one per row) if the table profile determines it, else None."""
        return None


@dataclass(frozen=True)
class NotNull(Constraint):
    """Require non-null values. Each null row counts as one failure."""

    kind = "not_null"

    def violations(self, tables: Tables) -> DataFrame:
        nulls_df = tables[self.table].filter(F.col(self.column).isNull())
        return nulls_df.selectExpr("1 AS failures", "1 AS failing_rows")

    def settled(self, profile: checks.Census) -> int | None:
        return profile.nulls[self.column]


@dataclass(frozen=True)
class Unique(Constraint):
    """Require unique values. Each duplicated non-null value counts as one failure."""

    kind = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        duplicates_df = checks.unique_failures(tables[self.table], self.column)
        return duplicates_df.selectExpr("1 AS failures", "n_records AS failing_rows")

    def settled(self, profile: checks.Census) -> int | None:
        return 0 if profile.proven_unique == self.column else None


@dataclass(frozen=True)
class PrimaryKey(Constraint):
    """Require unique, non-null values. Each null row or duplicated value counts as one failure."""

    kind = "primary_key"

    def violations(self, tables: Tables) -> DataFrame:
        constraints = (
            NotNull(self.table, self.column),
            Unique(self.table, self.column),
        )
        return union_all(rule.violations(tables) for rule in constraints)

    def settled(self, profile: checks.Census) -> int | None:
        return (
            profile.nulls[self.column] if profile.proven_unique == self.column else None
        )


@dataclass(frozen=True)
class AcceptedValues(Constraint):
    """Require non-null values to be in ``accepted``. Each distinct invalid value is one failure."""

    kind = "accepted_values"
    accepted: tuple

    def violations(self, tables: Tables) -> DataFrame:
        invalid_df = checks.accepted_values_failures(
            tables[self.table], self.column, self.accepted
        )
        return invalid_df.selectExpr("1 AS failures", "n_records AS failing_rows")


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Require non-null keys to exist in ``parent``'s same-named column. Each orphan row fails."""

    kind = "foreign_key"
    parent: str

    def violations(self, tables: Tables, *, spread: bool = False) -> DataFrame:
        """Count orphan rows per key. With ``spread``, the join uses all shuffle partitions.

        Otherwise AQE coalesces partitions by compressed size. A key takes a few bytes in the
        shuffle, but over a hundred in the receiving task's hash table and sort buffers.
        """
        key_counts_df = (
            tables[self.table]
            .filter(F.col(self.column).isNotNull())
            .groupBy(self.column)
            .count()
        )
        parent_keys_df = tables[self.parent].select(self.column)
        if spread:
            num_partitions = int(
                parent_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            parent_keys_df = parent_keys_df.dropna().repartition(
                num_partitions, self.column
            )
        unmatched_df = key_counts_df.join(parent_keys_df, self.column, "left_anti")
        return unmatched_df.selectExpr("count AS failures", "count AS failing_rows")


def audit(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return ``checked_rows``, ``failures``, ``failing_rows`` and ``passed`` for each constraint.

    One aggregation per table gives its row count and resolves its null checks and, usually, its
    key check.
    """
    spark = next(iter(tables.values())).sparkSession

    def profile_table(table: str) -> tuple[str, checks.Census]:
        table_rules = [rule for rule in constraints if rule.table == table]
        not_null_columns = [
            rule.column
            for rule in table_rules
            if isinstance(rule, NotNull | PrimaryKey)
        ]
        key_columns = [
            rule.column for rule in table_rules if isinstance(rule, Unique | PrimaryKey)
        ]
        return table, checks.Census.take(tables[table], not_null_columns, key_columns)

    def get_tagged_violations(rule: Constraint) -> DataFrame:
        tags = {
            "table_name": rule.table,
            "column_name": rule.column,
            "constraint_type": rule.kind,
        }
        if (
            isinstance(rule, ForeignKey)
            and profiles[rule.parent].rows > LARGE_PARENT_ROWS
        ):
            return with_constant_columns(rule.violations(tables, spread=True), **tags)
        return with_constant_columns(rule.violations(tables), **tags)

    parent_names = {rule.parent for rule in constraints if isinstance(rule, ForeignKey)}
    table_names = parent_names | {rule.table for rule in constraints}
    profiles = dict(run_concurrently(spark, profile_table, table_names))
    failure_counts = {rule: rule.settled(profiles[rule.table]) for rule in constraints}
    constraints_df = create_literal_df(
        spark,
        [
            (r.table, r.column, r.kind, profiles[r.table].rows, n, n)
            for r, n in failure_counts.items()
        ],
        "table_name string, column_name string, constraint_type string, "
        "row_count bigint, failures bigint, failing_rows bigint",
    )
    return (
        union_all(
            [
                constraints_df,
                *(
                    get_tagged_violations(rule)
                    for rule in constraints
                    if failure_counts[rule] is None
                ),
            ]
        )
        .groupBy(constraints_df.columns[:3])
        .agg(
            F.max("row_count").alias("checked_rows"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("failures", "failing_rows")
            ),
        )
        .withColumn("passed", F.col("failures") == 0)
    )
