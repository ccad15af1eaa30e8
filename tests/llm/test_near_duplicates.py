"""Test the Jaccard join's edges and clusters against a brute-force all-pairs comparison."""

import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import near_duplicates, queries
from shoplake.llm.arrays import lengths_to_offsets
from shoplake.llm.components import component_roots, local_roots
from shoplake.llm.minhash import Similarity
from shoplake.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from shoplake.llm.texts import Texts
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus,
    id_order,
    edge_case_documents,
    overlapping_documents,
    words,
)
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force(documents):
    tokenized = [(text or "").encode().lower().split() for _, text in documents]
    shingles = [
        {tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, 1)) if w}
        for w in tokenized
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j and a and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for i, a in enumerate(shingles)
    ]
    for i, (doc_id, _) in enumerate(documents):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {j for node in frontier for j in neighbors[node]} - visited
        yield doc_id, min((documents[j][0] for j in visited), key=id_order), len(
            neighbors[i]
        )


def make_chained_documents():
    """Build a corpus with a chain of pairs exactly at the Jaccard threshold, the last just below."""
    base = words(7, 400)
    starts = [*range(0, 120, 10), 121]
    chain = [
        (500 + n * 7 % 13, " ".join(base[pos : pos + 94]))
        for n, pos in enumerate(starts)
    ]
    short_docs = [(600, "Two words"), (601, "two\nWORDS"), (602, "two other words")]
    return overlapping_documents() + edge_case_documents() + chain + short_docs


def test_blocked_join_matches_brute_force_on_chains_and_edge_cases(spark):
    documents = make_chained_documents()
    actual = jaccard_classes(create_corpus(spark, documents), block_places=7)
    assert_same_rows(actual.collect(), brute_force(documents))


def test_keeps_one_row_per_cluster(spark):
    documents = overlapping_documents() + edge_case_documents()
    clusters = zip(documents, brute_force(documents), strict=True)
    expected = {
        document
        for document, (doc_id, cluster_id, _) in clusters
        if doc_id == cluster_id
    }
    rows = assert_extra_columns_preserved(
        drop_near_duplicates(create_corpus(spark, documents))
    )
    assert_same_rows([(row.doc_id, row.text) for row in rows], expected)


@pytest.fixture
def tiles(monkeypatch):
    """Record block-pair counts per comparison, treating three or more blocks as a hot bucket."""
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 2)
    counts = []
    original_compare = near_duplicates._JaccardJoin._compare

    def compare_spy(join, blocks, block_pairs):
        counts.append(block_pairs.count())
        return original_compare(join, blocks, block_pairs)

    monkeypatch.setattr(near_duplicates._JaccardJoin, "_compare", compare_spy)
    return counts


def test_counts_edges_in_hot_bucket_core_without_comparing_its_blocks(spark, tiles):
    base = words(8, 240)
    documents = [(n, " ".join([*base[:200], str(n % 400)])) for n in range(1, 431)]
    documents += [(500 + n, " ".join(base[n : n + 200])) for n in range(0, 40, 3)]
    documents += [(600 + n, " ".join([*words(9, 100), str(n)])) for n in range(40)]
    actual = jaccard_classes(create_corpus(spark, documents), block_places=10)
    assert_same_rows(actual.collect(), brute_force(documents))
    assert sum(tiles) < 200


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_core_pairs_meet_similarity_threshold(threshold):
    rng = random.Random(threshold)
    sets = [
        {
            *rng.sample(range(100), 100 - n_removed),
            *rng.sample(range(100, 10**6), n_added),
        }
        for n_removed in range(26)
        for n_added in range(0, 52, 2)
    ]
    flattened = Texts(
        np.concatenate([list(x) for x in sets]),
        lengths_to_offsets([len(x) for x in sets]),
    )
    core = list(
        compress(sets, Similarity(threshold).in_core(flattened, np.arange(100)))
    )
    min_similarity = min(len(a & b) / len(a | b) for a in core for b in core)
    assert threshold <= min_similarity < threshold + 0.02


def test_deduplicates_hot_bucket_without_comparing_all_block_pairs(spark, tiles):
    base = words(8, 240)
    documents = [(n, " ".join([*base[:200], str(n)])) for n in range(1, 401)]
    documents += [(500, " ".join(base[15:215])), (0, " ".join(base[30:230]))]
    documents += [(501, " ".join(base[:150]))]
    deduplicated_df = drop_near_duplicates(
        create_corpus(spark, documents), block_places=10
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [(0,), (501,)]
    assert len(tiles) == 2 and sum(tiles) < 200


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**22 * (1 - grid) ** 10
    tail = density[grid >= 0.8].sum() / density.sum()
    assert Similarity().posterior(22, 32) == pytest.approx(tail, rel=1e-3)


@pytest.mark.parametrize(("shift", "survivors"), [(10, 300), (45, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, survivors):
    texts = [
        " ".join(words(n, 200)[pos : pos + 94])
        for n in range(300)
        for pos in (0, shift)
    ]
    similarity = Similarity()
    signatures = similarity.signatures(similarity.shingles(pa.array(texts)))
    assert (
        similarity.plausible(signatures, np.arange(600).reshape(-1, 2).T).shape[1]
        == survivors
    )


def test_permuted_path_forms_one_connected_component(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(31, 30)]
    roots = component_roots(spark.createDataFrame(edges, "node long, root long"))
    assert to_sorted_tuples(roots) == [*((node, 0) for node in range(1, 24)), (31, 30)]
    assert local_roots(32, *np.transpose(edges)).tolist() == [0] * 24 + [
        *range(24, 31),
        30,
    ]


def test_jaccard_join_job_matches_brute_force(spark, small_dir):
    expected = brute_force(queries.read_texts(spark, small_dir).collect())
    assert_same_rows(queries.jaccard_join(spark, small_dir).collect(), expected)
