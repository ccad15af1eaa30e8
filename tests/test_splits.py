"""Tests for train/test split ratios and deterministic assignment by key and seed."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.ml import queries
from shoplake.operators.splits import TEST, random_split, stratified_split
from tests.support import to_sorted_tuples


def assert_split_ratio(assignments: list[str]) -> None:
    assert abs(assignments.count(TEST) / len(assignments) - 0.3) <= 2 / math.sqrt(
        len(assignments)
    )


@pytest.mark.parametrize("query", [queries.train_test_split, queries.stratified_split])
def test_split_ratio_is_independent_of_label_and_id(spark, sample_dir, query):
    rows = to_sorted_tuples(
        query(spark, sample_dir), "customer_id", "churn_label", "split"
    )
    assert len({row[0] for row in rows}) == len(rows) == 1200
    groups = defaultdict(list)
    for _, label, assignment in rows:
        groups[label].append(assignment)
        groups["all"].append(assignment)
    for assignments in groups.values():
        assert_split_ratio(assignments)
        assert_split_ratio(assignments[: len(assignments) // 2])


@pytest.mark.parametrize(
    "split",
    [
        lambda df, seed: random_split(df, "id", seed=seed),
        lambda df, seed: stratified_split(df, "id", "label", seed=seed),
    ],
)
def test_split_depends_on_seed_not_row_order_or_partitioning(spark, split):
    df = spark.range(300).withColumn("label", F.col("id") % 2)
    assignments = to_sorted_tuples(split(df, 1))
    assert (
        to_sorted_tuples(split(df.orderBy(F.desc("id")).repartition(3), 1))
        == assignments
    )
    assert to_sorted_tuples(split(df, 2)) != assignments


def test_stratified_split_rounds_per_class_test_size_half_up(spark):
    expected_test_sizes = {1: 0, 2: 1, 5: 2, 15: 5, 1005: 302}
    labels = [
        None if size == 5 else size for size in expected_test_sizes for _ in range(size)
    ]
    df = spark.createDataFrame(list(enumerate(labels)), "id int, label int")
    class_counts = (
        stratified_split(df, "id", "label")
        .groupBy("class_rows", "class_test_rows")
        .agg(F.count("*"), F.count_if(F.col("split") == TEST))
    )
    assert to_sorted_tuples(class_counts) == [
        (size, test_size, size, test_size)
        for size, test_size in expected_test_sizes.items()
    ]
