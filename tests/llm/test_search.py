"""Test that top-k search matches brute force and that its bounds prune candidates."""

import math

import numpy as np
import pytest

from shoplake.llm import queries
from shoplake.llm.search import (
    SegmentStatistics,
    quantise,
    prune_candidate_pairs,
    top_inner_products,
)
from tests.support import to_sorted_tuples

SCHEMA = "vec_id long, vector array<long>, score string"


def search_brute_force(vectors, query_vectors, k):
    results = []
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        ]
        scored = sorted(
            (-sum(map(int.__mul__, query, v)), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(results)


def make_vectors_df(spark, vectors):
    return spark.createDataFrame([(*row, "extra") for row in vectors], SCHEMA)


@pytest.mark.parametrize("magnitude", [2, 10**9])
def test_blocked_search_matches_brute_force_with_ties_and_edge_cases(spark, magnitude):
    rng = np.random.default_rng(1)
    valid = list(enumerate(rng.integers(-magnitude, magnitude, (400, 7)).tolist()))
    valid += [(400 + n, valid[0][1]) for n in range(200)] + [valid[1]] * 7
    valid += [(700, []), (701, [magnitude]), (702, [0] * 9)]
    invalid = [(None, [1] * 7), (800, None), (801, [1, None]), (802, [2**62, 2**62])]
    query_vectors = [*valid[:600:4], *valid[-3:]]
    result_df = top_inner_products(
        make_vectors_df(spark, valid + invalid),
        make_vectors_df(spark, query_vectors + query_vectors[:1] + invalid),
        5,
        2000,
        1300,
    )
    assert to_sorted_tuples(result_df) == search_brute_force(valid, query_vectors, 5)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_vectors_df(spark, [(0, [1, 2]), (1, [-3, 1])])
    empty_df = make_vectors_df(spark, [])
    assert to_sorted_tuples(top_inner_products(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, -1),
        (1, 1, 0, -1),
    ]
    assert to_sorted_tuples(top_inner_products(empty_df, vectors_df, 5)) == []
    assert to_sorted_tuples(top_inner_products(vectors_df, empty_df, 5)) == []


def test_pruning_has_no_false_negatives_and_few_false_positives():
    vectors = np.random.default_rng(2).integers(-100, 100, (1000, 64))
    scores = vectors[:20] @ vectors.T
    thresholds = scores.max(axis=1) * 0.7
    stats = SegmentStatistics.of(vectors)
    candidate_pairs = set(
        zip(*prune_candidate_pairs(stats[:20], stats, thresholds), strict=True)
    )
    assert candidate_pairs >= set(
        zip(*np.nonzero(scores >= thresholds[:, None]), strict=True)
    )
    assert len(candidate_pairs) < scores.size / 50


def test_quantisation_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([-0.001, 0.5, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert df.select(quantise("v", 256)).first()[0] == [-1, 128, None, None, None]


def test_exact_top_k_matches_brute_force(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "embeddings").collect()
    vectors = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in rows
    ]
    query_vectors = [row for row in vectors if row[0] % 50 == 0]
    assert to_sorted_tuples(
        queries.exact_top_k(spark, small_dir)
    ) == search_brute_force(vectors, query_vectors, 5)
