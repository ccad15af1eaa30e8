"""Test that Order MinHash fingerprints are sensitive to edits, ordering and repetition."""

import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm.__main__ import main
from shoplake.llm.fingerprints import OrderMinHash
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_corpus,
    edge_case_documents,
    random_text,
    words,
)


def compute_similarities(spark, hasher, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints = df.select(
        hasher.fingerprint("a").alias("a"), hasher.fingerprint("b").alias("b")
    )
    return [row[0] for row in fingerprints.select(hasher.likeness("a", "b")).collect()]


def test_similarity_decreases_with_edit_count(spark):
    base = words(1, 600)
    edited = [
        " ".join(w if n % step else "x" for n, w in enumerate(base))
        for step in (50, 10, 3)
    ]
    texts = [" ".join(base), *edited, random_text(2, 600)]
    similarities = compute_similarities(
        spark, OrderMinHash(), [(texts[0], text) for text in texts]
    )
    assert similarities[0] == 1 and similarities[-1] < 0.05
    assert all(
        prev > curr for prev, curr in zip(similarities, similarities[1:], strict=False)
    )


def test_order_affects_kmer_tuples_but_not_single_kmers(spark):
    rng = random.Random(1)
    parts = [rng.randbytes(1000).hex() for _ in range(20)]
    order = rng.sample(range(20), 20)
    pair = [("".join(parts), "".join(parts[index] for index in order))]
    concordant = [
        (i < j) == (order[i] < order[j]) for i in range(20) for j in range(20)
    ]
    assert compute_similarities(spark, OrderMinHash(tuple_size=1), pair)[0] > 0.95
    similarity = compute_similarities(spark, OrderMinHash(slots=2048), pair)[0]
    assert similarity == pytest.approx(sum(concordant) / len(concordant), abs=0.04)


def test_repeated_text_similarity_approximates_multiset_jaccard(spark):
    text = random_text(3, 2000)
    similarities = compute_similarities(
        spark, OrderMinHash(tuple_size=1, slots=1024), [(text, text * 4)]
    )
    assert similarities[0] == pytest.approx(1 / 4, abs=0.05)


def test_fingerprint_depends_only_on_text(spark):
    hasher = OrderMinHash()
    docs = create_corpus(
        spark,
        [*edge_case_documents(), (1, "a"), (2, "b"), *reversed(edge_case_documents())],
    )
    result = hasher.with_fingerprints(docs.withColumn("fingerprint", F.lit(0)))
    actual = {(row.text or "", bytes(row.fingerprint)) for row in result.collect()}
    assert len(actual) == len(dict(actual)) == len(set(dict(actual).values()))
    assert_extra_columns_preserved(result)
    assert hasher.with_fingerprints(create_corpus(spark, [])).count() == 0


def test_fingerprint_job_runs_from_cli(spark, small_dir, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data",
            small_dir,
            "--save",
            str(tmp_path / "prints"),
        ]
    )
    saved = spark.read.parquet(str(tmp_path / "prints"))
    assert saved.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
