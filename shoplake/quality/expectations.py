"""Expectation suites: named lists of row-level rules, evaluated in a single scan."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import null_if_missing
from shoplake.operators.rows import with_constant_columns, create_literal_df, union_all
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import require_columns

RESULTS_TABLE = "expectation_results"

_RESULT_SCHEMA = (
    "column_name string, expectation string, element_count bigint, missing_count bigint, "
    "unexpected_count bigint, unexpected_share double, success boolean"
)


@dataclass(frozen=True)
class Expectation(ABC):
    """Base class for single-column expectations. Null and NaN both count as missing."""

    kind: ClassVar[str]
    column: str

    @abstractmethod
    def is_broken(self, value: Column) -> Column:
        """Return true where ``value`` violates the rule. Missing values are passed in as null."""

    def applicable_rows(self, value: Column) -> Column:
        """Count the rows the rule applies to: by default, those with a non-null value."""
        return F.count(value)


@dataclass(frozen=True)
class ExpectNotNull(Expectation):
    """Expect no missing values."""

    kind = "not_null"

    def is_broken(self, value: Column) -> Column:
        return value.isNull()

    def applicable_rows(self, value: Column) -> Column:
        return F.count("*")


@dataclass(frozen=True)
class ExpectBetween(Expectation):
    """Expect values within an inclusive range. Either bound may be omitted."""

    kind = "between"
    low: float | None = None
    high: float | None = None

    def is_broken(self, value: Column) -> Column:
        return (value < F.lit(self.low)) | (value > F.lit(self.high))


@dataclass(frozen=True)
class ExpectInSet(Expectation):
    """Expect values to be in ``allowed``."""

    kind = "in_set"
    allowed: tuple

    def is_broken(self, value: Column) -> Column:
        return ~value.isin(*self.allowed)


@dataclass(frozen=True)
class ExpectationSuite:
    """A reusable rule set. Rules on an absent column are skipped unless it is ``required``."""

    name: str
    rules: tuple[Expectation, ...]
    required: tuple[str, ...] = ()

    def check(self, df: DataFrame) -> DataFrame:
        """Return one result row per applicable rule. Violations are reported, never raised."""
        require_columns(df, self.required, f"The table under {self.name}")
        result_structs = [
            _result_struct(rule, null_if_missing(df.schema[rule.column]))
            for rule in self.rules
            if rule.column in df.columns
        ]
        if not result_structs:
            return create_literal_df(df.sparkSession, [], _RESULT_SCHEMA)
        return df.agg(F.array(*result_structs).alias("results")).select(
            F.inline("results")
        )

    def describe(self) -> dict:
        """Return the suite definition as a JSON-serializable dict."""
        rules = [{"expectation": rule.kind, **asdict(rule)} for rule in self.rules]
        return {"name": self.name, "required_columns": self.required, "rules": rules}


def validate(
    lake: Lake, checks: Sequence[tuple[ExpectationSuite, str, DataFrame]]
) -> DataFrame:
    """Run each (suite, table name, df) check, save the suites and results, and return the results."""
    for suite in {suite for suite, _, _ in checks}:
        (lake.suites / f"{suite.name}.json").write_json(suite.describe())
    results_df = union_all(
        with_constant_columns(suite.check(df), suite_name=suite.name, table_name=name)
        for suite, name, df in checks
    )
    return lake.quality.table(RESULTS_TABLE).append_run(results_df)


def _result_struct(rule: Expectation, value: Column) -> Column:
    unexpected_count = F.count_if(rule.is_broken(value))
    return F.struct(
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.kind).alias("expectation"),
        F.count("*").alias("element_count"),
        F.count_if(value.isNull()).alias("missing_count"),
        unexpected_count.alias("unexpected_count"),
        F.try_divide(unexpected_count, rule.applicable_rows(value)).alias(
            "unexpected_share"
        ),
        (unexpected_count == 0).alias("success"),
    )
