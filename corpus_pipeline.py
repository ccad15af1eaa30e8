"""Build packed training sequences from raw documents: filter, deduplicate at three levels, pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the document schema. Stages that remove text update ``n_chars`` and drop a
document only if the removal leaves it blank. Nulls, duplicate rows and extra columns are handled
as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.lines import remove_repeated_lines
from shoplake.llm.near_duplicates import drop_near_duplicates
from shoplake.llm.packing import pack, token_pieces
from shoplake.llm.queries import PACKING_TOKENIZER, quality_model, read_table
from shoplake.llm.repeats import remove_repeated_bytes
from shoplake.llm.vocabulary import tokenizer_file
from shoplake.llm.workspace import scratch_tables

# Duplicate passages are measured in bytes, not words. Fifty words of prose usually exceed this
# threshold, but a duplicate passage of fifty or more short words is kept if it falls below it.
PASSAGE_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return quality_model(spark, docs, sf_dir).accepted(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line."""
    return _update_n_chars(
        remove_repeated_lines(_pack_extra_columns(docs)), F.size("removed_lines") > 0
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every passage that still occurs more than once."""
    return _update_n_chars(
        remove_repeated_bytes(_pack_extra_columns(docs), PASSAGE_BYTES),
        F.col("n_removed") > 0,
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token IDs and training sequence positions."""
    pieces = token_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet tables to shared storage.

    Packing checkpoints its pieces, so the result does not depend on the intermediate tables.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the other columns to avoid clashes with operator columns."""
    metadata = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", metadata.alias("original"))


def _update_n_chars(df: DataFrame, was_modified: Column) -> DataFrame:
    filtered_df = df.filter(~was_modified | F.col("text").rlike(r"\S"))
    docs = filtered_df.select(
        F.col("original").withField("text", F.col("text")).alias("row")
    )
    docs = docs.select("row.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
