"""Tests that data quality constraints and expectations detect violations."""

import math

import pytest

from shoplake.errors import SchemaError
from shoplake.quality.constraints import (
    AcceptedValues,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
    audit,
)
from shoplake.quality.expectations import (
    RESULTS_TABLE,
    ExpectBetween,
    ExpectInSet,
    ExpectNotNull,
    ExpectationSuite,
    validate,
)
from tests.support import to_sorted_tuples

CONSTRAINTS = [
    AcceptedValues("child", "id", (1, 64)),
    ForeignKey("child", "id", "parent"),
    NotNull("child", "id"),
    PrimaryKey("child", "id"),
    Unique("child", "id"),
]
SUITE = ExpectationSuite(
    "numbers",
    (
        ExpectNotNull("value"),
        ExpectBetween("value", high=1),
        ExpectInSet("value", (0, 1)),
        ExpectBetween("absent", low=0),
    ),
)


def run_constraint_checks(spark, ids: list, dtype: str = "bigint") -> list[tuple]:
    child = spark.createDataFrame([(value,) for value in ids], f"id {dtype}")
    parent = spark.createDataFrame([(1,), (1,), (64,), (None,)], f"id {dtype}")
    report = audit({"child": child, "parent": parent}, CONSTRAINTS)
    return to_sorted_tuples(report.drop("table_name", "column_name"))


@pytest.mark.parametrize("kind", ["bigint", "int", "string"])
def test_audit_counts_violations_per_constraint(spark, kind):
    assert run_constraint_checks(
        spark, [1, 64, -63, -63, -63, 0, None, None], kind
    ) == [
        ("accepted_values", 8, 2, 4, False),
        ("foreign_key", 8, 4, 4, False),
        ("not_null", 8, 2, 2, False),
        ("primary_key", 8, 3, 5, False),
        ("unique", 8, 1, 3, False),
    ]


@pytest.mark.parametrize("ids", [[], [1, 64]])
def test_clean_and_empty_tables_pass(spark, ids):
    assert run_constraint_checks(spark, ids) == [
        (constraint.kind, len(ids), 0, 0, True) for constraint in CONSTRAINTS
    ]


def test_primary_key_fails_on_nulls_without_duplicates(spark):
    assert ("primary_key", 3, 2, 2, False) in run_constraint_checks(
        spark, [1, None, None]
    )


def test_missing_values_violate_only_not_null_rule(spark):
    df = spark.createDataFrame(
        [(x,) for x in (1.0, -5.0, 2.0, math.nan, None)], "value double"
    )
    assert to_sorted_tuples(SUITE.check(df).drop("column_name")) == [
        ("between", 5, 2, 1, 1 / 3, False),
        ("in_set", 5, 2, 2, 2 / 3, False),
        ("not_null", 5, 2, 2, 2 / 5, False),
    ]
    assert set(
        to_sorted_tuples(SUITE.check(df.limit(0)), "unexpected_share", "success")
    ) == {(None, True)}


def test_rules_on_missing_columns_are_skipped_unless_required(spark):
    assert SUITE.check(spark.range(1)).isEmpty()
    with pytest.raises(SchemaError, match="value"):
        ExpectationSuite("strict", SUITE.rules, required=("value",)).check(
            spark.range(1)
        )


def test_each_validation_run_appends_to_results_table(spark, lake):
    df = spark.range(5).toDF("value")
    for _ in range(2):
        assert validate(lake, [(SUITE, "numbers", df)]).count() == 3
    assert to_sorted_tuples(
        lake.quality.table(RESULTS_TABLE).read().groupBy("run_id").count(), "count"
    ) == [
        (3,),
        (3,),
    ]
    stored_rule = (lake.suites / "numbers.json").read_json()["rules"][1]
    assert stored_rule == {
        "expectation": "between",
        "column": "value",
        "low": None,
        "high": 1,
    }
