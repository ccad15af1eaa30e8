"""Tests for nearest neighbor search against a brute-force NumPy reference."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoplake.features import queries
from shoplake.features.vectors import segment_means, filter_valid_vectors
from shoplake.operators import neighbors
from shoplake.sources.parquet import read_dataset
from tests.support import assert_same_rows, to_sorted_tuples

SCHEMA = "id bigint, vector array<double>"


def make_vectors_df(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(np.asarray(matrix, float).tolist())), SCHEMA
    )


def compute_cosine_similarities(queries, targets):
    queries, targets = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (queries, targets)
    )
    return queries @ targets.T


def assert_good_neighbors(actual, ids, matrix, k):
    """Assert valid neighbor lists with at least 50% recall and 90% of the exact total similarity."""
    similarity = compute_cosine_similarities(matrix, matrix)
    np.fill_diagonal(similarity, -2)
    index_by_id = {id_: row for row, id_ in enumerate(ids)}
    neighbors_by_id = defaultdict(list)
    for id_, rank, neighbor, score in sorted(actual):
        assert rank == len(neighbors_by_id[id_]) + 1 <= k
        assert score == pytest.approx(
            similarity[index_by_id[id_], index_by_id[neighbor]], abs=1e-12
        )
        neighbors_by_id[id_].append((-round(score, 10), neighbor))
    assert neighbors_by_id.keys() == index_by_id.keys()
    assert all(ranking == sorted(set(ranking)) for ranking in neighbors_by_id.values())

    top_indices = np.argsort(-similarity.round(10), axis=1, kind="stable")[:, :k]
    exact_pairs = {
        (ids[row], ids[column])
        for row, columns in enumerate(top_indices)
        for column in columns
    }
    assert (
        len(exact_pairs & {(id_, neighbor) for id_, _, neighbor, _ in actual})
        >= len(exact_pairs) / 2
    )
    assert (
        sum(row[3] for row in actual)
        >= 0.9 * np.take_along_axis(similarity, top_indices, 1).sum()
    )


@pytest.mark.parametrize("broadcast_limit", [neighbors.MAX_BROADCAST_QUERIES, 3])
def test_broadcast_and_tiled_exact_search_match_brute_force(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_QUERIES", broadcast_limit)
    monkeypatch.setattr(neighbors, "TILE_ROWS", 16)
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(40, 5))
    target_vectors = rng.normal(size=(90, 5))
    target_vectors[::3] = target_vectors[0] * rng.integers(1, 4, size=(30, 1))
    similarity = compute_cosine_similarities(query_vectors, target_vectors)
    top_indices = np.argsort(-similarity.round(9), axis=1, kind="stable")[:, :4]
    expected = [
        (query_id, rank, int(target_id), float(similarity[query_id, target_id]))
        for query_id, target_ids in enumerate(top_indices)
        for rank, target_id in enumerate(target_ids, start=1)
    ]
    result_df = neighbors.find_exact_neighbors(
        make_vectors_df(spark, query_vectors),
        make_vectors_df(spark, target_vectors),
        k=4,
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "folder", ["small_dir", "sample_dir", "large_dir", "messy_dir"]
)
def test_approximate_search_meets_minimum_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_vectors = to_sorted_tuples(
        filter_valid_vectors(read_dataset(spark, data_dir, "embeddings"), 64),
        "id",
        "vector",
    )
    ids, matrix = zip(*valid_vectors, strict=True)
    actual = to_sorted_tuples(queries.nearest_vectors_approx(spark, data_dir))
    assert_good_neighbors(actual, ids, np.array(matrix), k=10)


def test_approximate_search_reaches_90_percent_recall_on_random_vectors(spark):
    matrix = np.random.default_rng(3).normal(size=(2_000, 64))
    similarity = compute_cosine_similarities(matrix, matrix)
    np.fill_diagonal(similarity, -2)
    top_indices = np.argsort(-similarity, axis=1)[:, :10]
    actual = to_sorted_tuples(
        neighbors.find_approximate_neighbors(make_vectors_df(spark, matrix), k=10)
    )
    assert (
        sum(neighbor in top_indices[id_] for id_, _, neighbor, _ in actual)
        >= 0.9 * top_indices.size
    )
    assert (
        sum(row[3] for row in actual)
        >= 0.95 * np.take_along_axis(similarity, top_indices, 1).sum()
    )


def test_approximate_search_is_independent_of_partitioning_and_handles_skewed_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "TILE_ROWS", 100)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.3, size=(600, 16)
    )
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, matrix)
    actual = to_sorted_tuples(neighbors.find_approximate_neighbors(vectors_df, k=5))
    assert_good_neighbors(actual, range(600), matrix, k=5)
    assert (
        to_sorted_tuples(
            neighbors.find_approximate_neighbors(vectors_df.repartition(3), k=5)
        )
        == actual
    )


@pytest.mark.parametrize("size", [3_000, 24_000])
def test_comparisons_per_vector_stay_bounded_on_clustered_data(spark, size):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(size // 50, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (size, 32)
    )
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(size), "vector": list(matrix)})
    )
    ivf_dfs = neighbors.build_inverted_file(
        vectors_df.coalesce(4), 10, recall=0.6, similarity_share=0.93
    )
    probed_cells, indexed_cells = (
        dict(df.select("id", "cells").collect()) for df in ivf_dfs
    )
    cell_sizes = Counter(cell for cells in indexed_cells.values() for cell in cells)
    comparisons = sum(
        cell_sizes[cell] for cells in probed_cells.values() for cell in cells
    )
    assert comparisons < 4 * neighbors.CELL_ROWS * size

    top_indices = np.argsort(
        -compute_cosine_similarities(matrix[::100], matrix), axis=1
    )[:, 1:11]
    shared_cells = [
        {*probed_cells[100 * row]} & {*indexed_cells[neighbor]}
        for (row, _), neighbor in np.ndenumerate(top_indices)
    ]
    assert sum(map(bool, shared_cells)) >= len(shared_cells) / 2


@pytest.mark.parametrize("count", [0, 1, 2, 3])
def test_approximate_search_with_fewer_than_k_vectors(spark, count):
    vectors_df = make_vectors_df(spark, [[1, 0], [1, 1], [-1, 0]][:count])
    assert neighbors.find_approximate_neighbors(vectors_df, k=10).count() == count * (
        count - 1
    )


def test_segment_means_exclude_segments_with_zero_mean_vector(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (2, [-1.0, -2.0], 0),
        (3, [1.0, 0.0], 1),
        (4, [5.0, 5.0], None),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA + ", label int")
    assert to_sorted_tuples(segment_means(vectors_df)) == [(1, [1.0, 0.0])]
