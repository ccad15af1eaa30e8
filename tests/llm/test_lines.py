"""Test the edit-distance join used for line deduplication against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import queries
from shoplake.llm.edit_distance import within_edit_distance
from shoplake.llm.lines import remove_repeated_lines, segment_blocking_keys
from shoplake.llm.templates import hot_key_blocking_keys, choose_segment_bounds
from shoplake.llm.texts import Texts
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus,
    id_order,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def apply_random_edits(line, edits, rng):
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        line = line[:pos] + rng.choice(["", "a", "🙂"]) + line[pos + rng.randrange(2) :]
    return line


def brute_force(documents, edits, min_length):
    def is_near_duplicate(a, b):
        comparable = min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= edits
        return a == b or (comparable and distance(a, b) <= edits)

    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda document: id_order(document[0])
    ):
        lines, removed = text.split("\n") if text else [], []
        for line_number, line in enumerate(lines):
            if line.strip():
                removed += [line_number] * any(
                    is_near_duplicate(line, other) for other in seen
                )
                seen.add(line)
        deduplicated = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = (doc_id, deduplicated, len(lines), removed)
    return [results[document] for document in documents]


@settings(deadline=None)
@given(
    st.lists(st.text("ab🙂", max_size=12), min_size=1, max_size=12), st.integers(0, 6)
)
def test_banded_edit_distance_matches_full_matrix(strings, edits):
    left, right = np.divmod(np.arange(len(strings) ** 2), len(strings))
    actual = within_edit_distance(
        Texts.as_code_points(pa.array(strings)), left, right, edits
    )
    assert actual.tolist() == [
        distance(a, b) <= edits for a in strings for b in strings
    ]


@pytest.mark.parametrize("letters", ["aaaaaab", "ab", "abcdefgh"])
def test_edit_distance_correctly_skips_long_matching_runs(letters):
    rng = random.Random(letters)
    lines = ["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(150)]
    edited_lines = [apply_random_edits(line, rng.randrange(8), rng) for line in lines]
    texts = Texts.as_code_points(pa.array(lines + edited_lines))
    distances = np.array(list(map(distance, lines, edited_lines)))
    for edits in range(6):
        actual = within_edit_distance(texts, np.arange(150), np.arange(150, 300), edits)
        assert actual.tolist() == (distances <= edits).tolist()


def test_edit_distance_handles_long_lines_edited_at_both_ends():
    line = random_text(1, 100_000)
    texts = Texts.as_code_points(pa.array([line, f"X{line[:-1]}Y"]))
    actual = [
        within_edit_distance(texts, np.array([0]), np.array([1]), edits)[0]
        for edits in (1, 2)
    ]
    assert actual == [False, True]


@pytest.mark.parametrize("edits", range(6))
def test_near_duplicate_lines_share_segment_blocking_key(edits):
    rng = random.Random(edits)
    lines = [random_text(n, 30)[: rng.randrange(12 + edits, 70)] for n in range(1000)]
    join_sides = (lines, [apply_random_edits(line, edits, rng) for line in lines])
    keys = (
        segment_blocking_keys(Texts.as_code_points(pa.array(x)), edits, 12)
        for x in join_sides
    )
    for left, right in zip(
        *(side.to_lists().to_pylist() for side in keys), strict=True
    ):
        assert any(a >> 1 == b >> 1 and (a | b) & 1 for a in left for b in right)


@pytest.mark.parametrize(("edits", "block_lines"), [(2, 1000), (3, 4)])
def test_edge_cases_and_hot_keys_match_brute_force(spark, edits, block_lines):
    rng = random.Random(edits)
    base_lines = [
        "",
        "  ",
        *(random_text(n, 20)[:length] for n, length in enumerate([5, 12, 27, 28, 44])),
    ]
    documents = edge_case_documents() + [
        (
            n,
            "\n".join(
                apply_random_edits(rng.choice(base_lines), rng.randrange(5), rng)
                for _ in range(5)
            ),
        )
        for n in range(40)
    ]
    result = remove_repeated_lines(
        create_corpus(spark, documents), edits, 12, block_lines
    )
    actual = [
        (r.doc_id, r.text, r.n_lines, r.removed_lines)
        for r in assert_extra_columns_preserved(result)
    ]
    assert_same_rows(actual, brute_force(documents, edits, 12))


def generate_log_lines(count, rng):
    """Generate synthetic log lines that differ only in a short request ID."""
    request_ids = (f"{rng.getrandbits(rng.choice([56, 64])):x}" for _ in range(count))
    return [
        f"the request with the number {request_id} was answered in good time"
        for request_id in request_ids
    ]


@pytest.mark.parametrize("edits", range(5))
def test_near_duplicate_lines_share_blocking_key_for_any_segment_bounds(edits):
    rng = random.Random(edits)
    lines = [random_text(n, 30)[: rng.randrange(6, 40)] for n in range(2000)]
    bounds = np.array(
        [[0, *sorted(rng.choices(range(45), k=edits + 1))] for _ in lines]
    )
    join_sides = (lines, [apply_random_edits(line, edits, rng) for line in lines])
    keys = (
        hot_key_blocking_keys(
            Texts.as_code_points(pa.array(x)), np.arange(2000), bounds
        )
        for x in join_sides
    )
    for left, right in zip(
        *(side.to_lists().to_pylist() for side in keys), strict=True
    ):
        assert any(a >> 1 == b >> 1 and (a | b) & 1 for a in left for b in right)


def test_sampled_segment_bounds_split_hot_key_that_uniform_bounds_do_not():
    log_lines = pa.array(generate_log_lines(50_000, random.Random(1)))
    lines = Texts.as_code_points(log_lines)
    bounds = np.tile(
        choose_segment_bounds(Texts.as_code_points(log_lines[:1000]), 2),
        (len(log_lines), 1),
    )
    keys = (
        segment_blocking_keys(lines, 2, 24),
        hot_key_blocking_keys(lines, np.zeros(len(log_lines), int), bounds),
    )
    uniform_max, sampled_max = (
        np.unique(x.symbols >> 1, return_counts=True)[1].max() for x in keys
    )
    assert uniform_max > 40_000 and sampled_max < 50


def test_templated_lines_with_hot_keys_match_brute_force(spark):
    rng = random.Random(2)
    lines = generate_log_lines(50, rng)
    lines += [
        apply_random_edits(rng.choice(lines), rng.randrange(1, 5), rng)
        for _ in range(40)
    ]
    documents = [(n, "\n".join(lines[n::30])) for n in range(30)]
    result = remove_repeated_lines(create_corpus(spark, documents), block_lines=8)
    actual = [(r.doc_id, r.text, r.n_lines, r.removed_lines) for r in result.collect()]
    assert_same_rows(actual, brute_force(documents, 2, 24))


def test_line_dedup_job_removes_duplicates_and_retains_most_distinct_lines(
    spark, sample_dir
):
    rows = queries.line_dedup(spark, sample_dir).collect()
    retained = [line for row in rows for line in row.text.split("\n") if line.strip()]
    texts = queries.read_texts(spark, sample_dir).collect()
    distinct = {line for row in texts for line in row.text.split("\n") if line.strip()}
    assert len(rows) == len(texts)
    assert 0.99 * len(distinct) < len(retained) == len(distinct.intersection(retained))
