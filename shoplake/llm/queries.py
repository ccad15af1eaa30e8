"""Corpus jobs that read the ``documents``, ``labels`` or ``embeddings`` table of a data directory.

When an operator's output is as large as its input, the job returns counts and a digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe
from shoplake.llm.fingerprints import OrderMinHash
from shoplake.llm.language_model import fit_language_model
from shoplake.llm.lines import remove_repeated_lines
from shoplake.llm.near_duplicates import jaccard_classes
from shoplake.llm.packing import pack, token_pieces
from shoplake.llm.quality import MIN_QUALITY_SCORE, QualityModel, fit_quality_model
from shoplake.llm.repeats import remove_repeated_bytes
from shoplake.llm.search import quantise, top_inner_products
from shoplake.llm.substrings import remove_repeated_passages
from shoplake.llm.vocabulary import tokenizer_file

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUANTISATION_SCALE = 256
QUERY_SPACING = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet file or directory from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` columns of the documents table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the fold excluded from training, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on ``docs`` and their labels, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out(QUALITY_FOLDS)
    )
    return fit_quality_model(docs, train_labels)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_texts(spark, data_dir)
    scored = quality_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and bytes."""
    tokens = bpe.read_ranks(tokenizer_file(BYTE_PAIR_RANKS, tokenizer_dir))
    encoded = bpe.encode(read_texts(spark, data_dir), tokens).drop("text")
    # Serialise the ids as JSON to avoid allocating a string object per id.
    decoded = bpe.decode(encoded, tokens).withColumn(
        "json", F.to_json("token_ids").cast("binary")
    )
    joined_ids = F.substring("json", F.lit(2), F.length("json") - 2)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, which diverges as edit distance grows."""
    return OrderMinHash().with_fingerprints(read_texts(spark, data_dir)).drop("text")


def exact_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours of every 50th embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", QUANTISATION_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), k
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return remove_repeated_lines(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_classes(read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, returning counts and a digest."""
    single_spaced = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256)
    return remove_repeated_passages(read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, returning counts and a digest."""
    return remove_repeated_bytes(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on the training folds and compute each document's log probability."""
    docs = read_texts(spark, data_dir)
    model = fit_language_model(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and token id checksum."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = token_pieces(read_texts(spark, data_dir), tokenizer)
    return pack(chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
