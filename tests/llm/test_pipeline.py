"""End-to-end corpus pipeline tests: the effect of each stage, edge cases and empty input."""

import pytest

import corpus_pipeline
from shoplake.llm import queries
from shoplake.llm.workspace import scratch_tables
from tests.llm.corpora import create_corpus, edge_case_documents
from tests.llm.test_packing import assert_tightly_packed
from tests.support import index_by_key


def stage_outputs(spark, docs_df, data_dir):
    outputs = []
    with scratch_tables(spark) as materialize:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            output_df = materialize(stage(spark, docs_df, data_dir))
            assert output_df.dtypes == docs_df.dtypes
            outputs.append(output_df.collect())
            docs_df = output_df
        return [
            *outputs,
            corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect(),
        ]


def test_each_stage_removes_its_injected_defect(spark, small_dir, large_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    high_quality_df = queries.read_table(spark, large_dir, "labels").filter(
        "quality = 1 AND doc_id > 5000"
    )
    source_docs = queries.read_table(spark, large_dir, "documents").join(
        high_quality_df, "doc_id"
    )
    source_docs = (
        source_docs.filter("lang = 'en' AND n_chars BETWEEN 3000 AND 4000")
        .orderBy("doc_id")
        .take(3)
    )
    first, second, third = (" ".join(row.text.split()) for row in source_docs)
    # Synthetic defects: all caps with "!!", duplicate line, one-line near-duplicate, duplicate passage.
    injected = {
        1001: first,
        1002: first.upper().replace(" ", "!! "),
        1003: f"{second}\n{first[1:]}",
        1004: first[40:],
        1005: f"{third} {second[1000:1600]}",
    }
    injected_rows = [
        (doc_id, text, "en", "planted", len(text)) for doc_id, text in injected.items()
    ]
    docs_df = docs_df.union(spark.createDataFrame(injected_rows, docs_df.schema))
    *cleaning_outputs, packed_rows = stage_outputs(spark, docs_df, small_dir)
    accepted, line_deduped, doc_deduped, passage_deduped = (
        {row.doc_id: row.text for row in rows} for rows in cleaning_outputs
    )

    assert injected.keys() - accepted.keys() == {1002}
    assert (line_deduped[1003], line_deduped[1004]) == (second, injected[1004])
    assert 1004 not in doc_deduped and doc_deduped[1005] == injected[1005]
    assert passage_deduped[1001] == first and passage_deduped[1005].strip() == third
    assert all(
        row.n_chars == len(row.text) for rows in cleaning_outputs for row in rows
    )
    assert {row.doc_id for row in packed_rows} == passage_deduped.keys()


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, small_dir, documents):
    *_, cleaned_rows, packed_rows = stage_outputs(
        spark, create_corpus(spark, documents), small_dir
    )
    assert sum(row.piece == 0 for row in packed_rows) == len(cleaned_rows)
    assert [row.doc_id for row in cleaned_rows].count(9005) == bool(documents)


def test_pipeline_packs_most_distinct_high_quality_documents(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert_tightly_packed(rows, 2048)
    labels = index_by_key(queries.read_table(spark, small_dir, "labels"), "doc_id")
    packed_labels = [
        labels[row.doc_id].quality
        for row in rows
        if row.piece == 0 and row.doc_id in labels
    ]
    assert set(packed_labels) == {1} and len(packed_labels) > 0.8 * sum(
        row.quality for row in labels.values()
    )
