"""Document scoring with a word-level probabilistic suffix tree.

The root holds the full vocabulary, and deeper levels hold all n-grams that meet a fixed minimum
count. Both grow with the corpus, so they are counted, smoothed and pruned as tables, and texts are
scored by joining against them. The most frequent n-grams are sent to the tasks as a cache, which
keeps hot keys out of those joins without affecting scores.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import lengths_to_offsets, segment_sums
from shoplake.llm.documents import (
    Batches,
    Columns,
    map_groups,
    split_batches,
    transform,
)
from shoplake.llm.hashing import GOLDEN_RATIO_64, mix64
from shoplake.llm.packed import (
    RECORD_BATCH_SIZE,
    Bundle,
    Records,
    sum_by_key,
    pack_by_bucket,
    unpack_field,
    rebatch_records,
    assign_buckets,
    packed_schema,
    unpack_records,
    select_bundle_table,
)
from shoplake.llm.string_tables import (
    COUNT_FIELDS,
    PARTIAL_COUNT_FIELDS,
    WINDOW_FIELDS,
    Codebook,
    compute_partial_counts,
    count_frequent_ngrams,
    sum_weights_by_row,
    total_tallies,
    windows_to_count,
    windows_to_score,
)
from shoplake.llm.suffix_tree import (
    CACHED,
    END,
    PSEUDOCOUNT,
    START,
    SuffixTreeBuilder,
    NgramMatcher,
    SuffixTree,
)
from shoplake.llm.texts import LONG_WORD_LENGTH, Texts, Words
from shoplake.llm.workspace import scratch_tables, short_lived_shuffles
from shoplake.scratch import checkpointed

# Keys are shuffled in sequential passes, so only one pass's shuffle files are on disk at a time.
_COUNT_PASSES = 2
_LEVEL_PASSES = 2
_JOIN_PASSES = 3

# An n-gram is a hot key if it would fill this fraction of a bucket.
_HOT_SHARE = 1 / 16

# There are far fewer repeated n-grams than tokens, so they need only this fraction of the buckets.
_LEVEL_SHARE = 1 / 4

# Packed counts and bucket ids are small values in wide fields, which zstd compresses best.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` holds the ``count`` of every ``token`` in the training texts.

    ``tree`` is the in-memory cache. Any remaining token counts and n-gram weights are stored in
    ``uncached``, partitioned into ``buckets`` buckets.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent_counts: np.ndarray
    tree: SuffixTree
    uncached: DataFrame | None
    buckets: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are base-10 log probabilities of the full text; ``base_score`` uses only the
        unigram (root) level. Null text is treated as empty, with the end marker as its only token.
        Rows with a null or duplicate id are scored normally, and other columns are ignored.
        """
        schema = (
            "doc_id long, n_tokens long, lift double, n_found long, found_counts double, "
            "codes binary, uncoded binary"
        )
        words = self.tree.keys[0]
        counts = self.frequent_counts
        codebook = Codebook(words, counts)
        score_batches = partial(
            _score_cached, tree=self.tree, counts=counts, codebook=codebook
        )
        cached_scores = transform(docs.select("doc_id", "text"), score_batches, schema)
        spark = docs.sparkSession
        with short_lived_shuffles(spark), scratch_tables(
            spark, **_COMPRESSION_OPTIONS
        ) as materialize:
            cached_scores = materialize(
                cached_scores.withColumn("row", F.monotonically_increasing_id())
            )
            encoded = cached_scores.select("row", "codes", "uncoded")
            partial_sums = cached_scores.select(
                "row", "lift", "n_found", "found_counts"
            )
            if self.uncached is not None:
                for pass_index in range(_JOIN_PASSES):
                    partial_sums = partial_sums.union(
                        materialize(self._uncached_sums(encoded, codebook, pass_index))
                    )
            totals = partial_sums.groupBy("row").agg(
                *(F.sum(c).alias(c) for c in partial_sums.columns[1:])
            )
            base_score = (
                F.col("found_counts")
                + (F.col("n_tokens") - F.col("n_found")) * math.log10(PSEUDOCOUNT)
                - F.col("n_tokens")
                * math.log10(_smoothed_total(self.train_tokens, self.distinct_tokens))
            )
            return checkpointed(
                cached_scores.select("row", "doc_id", "n_tokens")
                .join(totals, "row")
                .select(
                    "doc_id",
                    "n_tokens",
                    F.col("n_found").alias("n_known"),
                    base_score.alias("base_score"),
                    (base_score + F.col("lift")).alias("score"),
                )
            )

    def _uncached_sums(
        self, encoded: DataFrame, codebook: Codebook, pass_index: int
    ) -> DataFrame:
        """Sum the contributions of uncached n-grams per ``row`` for one pass's bucket range."""
        hot_matcher = NgramMatcher(self.tree.hot)
        num_buckets = self.buckets
        bucket_range = range(
            num_buckets * pass_index // _JOIN_PASSES,
            num_buckets * (pass_index + 1) // _JOIN_PASSES,
        )

        def emit_windows(batches: Batches) -> Iterator[Columns]:
            for records in rebatch_records(_decode_token_batches(batches, codebook)):
                yield windows_to_score(records, hot_matcher, num_buckets, bucket_range)

        windows = transform(
            encoded, emit_windows, packed_schema([*WINDOW_FIELDS, "row"])
        )
        weights = self.uncached.filter(
            F.col("bucket").between(bucket_range.start, bucket_range.stop - 1)
        )
        return sum_weights_by_row(weights, windows, codebook, len(hot_matcher.levels))


def fit_language_model(
    docs: DataFrame,
    max_context: int = 3,
    cache_share: float = 5e-7,
    min_count: int = 2,
    min_divergence: float = 1.0,
) -> LanguageModel:
    """Fit a model on every row's ``text``, tokenized as ASCII-lowercased words plus an end marker.

    Contexts have up to ``max_context`` tokens. A context stores the continuations seen at least
    ``min_count`` times, regardless of corpus size, and is kept if it passes the pruning test in
    ``SuffixTreeBuilder.smoothed``. N-grams whose count is at least ``cache_share`` of all tokens are
    cached, which limits each level to roughly ``1 / cache_share`` cache entries. Null text is
    treated as empty, duplicate rows are all counted, and a model fitted on no rows scores every
    text as 0.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    max_order = max_context + 1
    parallelism = spark.sparkContext.defaultParallelism
    with short_lived_shuffles(spark):
        counts = checkpointed(_count_tokens_and_estimate_ngrams(texts, max_order))
        token_counts = counts.filter("depth = 0").select("key", "count")
        vocabulary = token_counts.filter(F.col("key") != START).toDF("token", "count")
        total, distinct = (
            n or 0 for n in vocabulary.agg(F.sum("count"), F.count("*")).first()
        )
        num_buckets = max(_JOIN_PASSES * parallelism, total // RECORD_BATCH_SIZE)
        cache_threshold = math.ceil(cache_share * total)
        hot_threshold = math.ceil(_HOT_SHARE * total / num_buckets)
        builder = SuffixTreeBuilder(
            max_context=max_context,
            min_count=min_count,
            min_divergence=min_divergence,
            cached_count=cache_threshold,
            hot_count=max(hot_threshold, cache_threshold),
            buckets=num_buckets,
            level_buckets=max(parallelism, math.ceil(_LEVEL_SHARE * num_buckets)),
        )
        cached_words = sum_by_key(
            _collect_records(token_counts.filter(F.col("count") >= cache_threshold)),
            "key",
        )
        codebook = Codebook(cached_words["key"], cached_words["count"])
        hot_ngrams = _collect_records(counts.filter(F.col("count") >= hot_threshold))
        hot_matcher = NgramMatcher(
            [
                hot_ngrams["key"][hot_ngrams["depth"] == depth]
                for depth in range(max_order)
            ]
        )
        passes = range(_COUNT_PASSES if max_context else 0)
        pass_counts = [
            _count_repeated_ngrams(texts, hot_matcher, codebook, builder, i)
            for i in passes
        ]
        weights = _build_tree_weights(
            builder.root(token_counts, _smoothed_total(total, distinct)),
            pass_counts,
            builder,
        )
    tree = SuffixTree.fetch(weights, max_order, builder.hot_count)
    uncached_weights = weights.filter(F.col("bucket") != CACHED)
    uncached = None if uncached_weights.isEmpty() else uncached_weights
    return LanguageModel(
        vocabulary, total, distinct, cached_words["count"], tree, uncached, num_buckets
    )


def tokenize_texts(column: pa.Array) -> Texts:
    """Tokenize each text into ``START``, the 64-bit hashes of its words, and ``END``."""
    words = Texts.as_bytes(column).lower().words()
    bounds = np.repeat(words.offsets, 2)[1:-1]
    tokens = np.insert(_word_hashes(words), bounds, np.tile([START, END], len(column)))
    return Texts(tokens, lengths_to_offsets(np.diff(words.offsets) + 2))


def _word_hashes(words: Words) -> np.ndarray:
    """Hash each word in 8-byte chunks, seeded with its length, so most words take one iteration."""
    padded = np.concatenate([words.symbols, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = words.starts
    lengths = words.ends - words.starts
    hashes = lengths.view(np.uint64) * GOLDEN_RATIO_64
    pending = slice(None)
    remaining_bytes = np.minimum(lengths, LONG_WORD_LENGTH)
    while len(starts):
        chunks = byte_windows[starts] & _PREFIX_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ chunks)
        unfinished = np.flatnonzero(remaining_bytes > 8)
        pending = unfinished if isinstance(pending, slice) else pending[unfinished]
        starts = starts[unfinished] + 8
        remaining_bytes = remaining_bytes[unfinished] - 8
    for word_index in np.flatnonzero(lengths > LONG_WORD_LENGTH):
        word_bytes = words.symbols[words.starts[word_index] : words.ends[word_index]]
        hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes.tobytes())
    return hashes.view(np.int64)


def _smoothed_total(total_tokens: int, vocabulary_size: int) -> float:
    return total_tokens + PSEUDOCOUNT * (vocabulary_size + 1)


def _iter_token_batches(batches: Batches) -> Iterator[np.ndarray]:
    """Yield arrays of about ``RECORD_BATCH_SIZE`` tokens without splitting any text."""
    chunks = (
        {"token": tokenize_texts(batch["text"]).symbols}
        for batch in split_batches(batches)
    )
    return (records["token"] for records in rebatch_records(chunks))


def _count_tokens_and_estimate_ngrams(texts: DataFrame, longest: int) -> DataFrame:
    """Return a ``count`` per ``key``: exact for tokens, estimated for n-grams (``depth`` > 0)."""
    num_buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Batches) -> Iterator[Columns]:
        return (
            compute_partial_counts(tokens, longest, num_buckets)
            for tokens in _iter_token_batches(batches)
        )

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        return map(total_tallies, unpack_records(batches, "key"))

    counts = transform(texts, count_partition, packed_schema(PARTIAL_COUNT_FIELDS))
    counts = counts.repartition("bucket").sortWithinPartitions("bucket")
    counts = transform(counts, merge_counts, "key long, count long, depth int")
    return counts.groupBy("key", "depth").agg(F.sum("count").alias("count"))


def _count_repeated_ngrams(
    texts: DataFrame,
    hot_matcher: NgramMatcher,
    codebook: Codebook,
    builder: SuffixTreeBuilder,
    pass_index: int,
) -> DataFrame:
    """Run one pass of ``count_frequent_ngrams``, with one table per length, bucketed by suffix."""
    bundle = Bundle(
        **{
            f"level_{depth}": COUNT_FIELDS
            for depth in range(1, len(hot_matcher.levels))
        }
    )
    num_buckets = builder.buckets // _COUNT_PASSES

    def emit_windows(batches: Batches) -> Iterator[Columns]:
        for tokens in _iter_token_batches(batches):
            yield windows_to_count(
                tokens, hot_matcher, codebook, num_buckets, pass_index, _COUNT_PASSES
            )

    def count_ngrams(windows: pa.RecordBatch) -> Batches:
        levels = count_frequent_ngrams(
            windows, hot_matcher, codebook, builder.min_count
        )
        for name, ngrams in zip(bundle.schema.names, levels, strict=True):
            bucket_ids = assign_buckets(ngrams["suffix"], builder.level_buckets)
            yield bundle.rows(**{name: pack_by_bucket(ngrams, bucket_ids)})

    windows = transform(texts, emit_windows, packed_schema(WINDOW_FIELDS))
    return map_groups(windows, ["bucket"], count_ngrams, bundle.schema, "codes")


def _build_tree_weights(
    root: DataFrame, pass_counts: list[DataFrame], builder: SuffixTreeBuilder
) -> DataFrame:
    """Compute the weights of all tree levels, dropping each intermediate table after its last use."""
    spark = root.sparkSession
    depths = range(1, builder.max_context + 1)
    num_passes = (
        min(
            _LEVEL_PASSES,
            builder.level_buckets // spark.sparkContext.defaultParallelism,
        )
        or 1
    )

    def join_in_passes(
        join: Callable, ngrams: DataFrame, level: DataFrame, materialize: Callable
    ) -> DataFrame:
        lower_order = select_bundle_table(level, "strings")
        predicates = (
            F.col("bucket") % num_passes == pass_index
            for pass_index in range(num_passes)
        )
        parts = (
            materialize(join(ngrams.filter(predicate), lower_order.filter(predicate)))
            for predicate in predicates
        )
        return reduce(DataFrame.union, parts)

    with ExitStack() as stack:

        def open_scratch_scope() -> (
            tuple[Callable[[DataFrame], DataFrame], Callable[[], None]]
        ):
            scope = stack.enter_context(ExitStack())
            return (
                scope.enter_context(scratch_tables(spark, **_COMPRESSION_OPTIONS)),
                scope.close,
            )

        materialize_for_pruning, _ = open_scratch_scope()
        with scratch_tables(spark, **_COMPRESSION_OPTIONS) as materialize_for_split:
            pass_tables = list(map(materialize_for_split, pass_counts))
            level_counts = []
            for depth in depths:
                parts = (
                    select_bundle_table(table, f"level_{depth}")
                    for table in pass_tables
                )
                materialize, release = open_scratch_scope()
                level_counts.append(
                    (materialize(reduce(DataFrame.union, parts)), release)
                )

        materialize, release_level = open_scratch_scope()
        level, weights, undecided, parents = materialize(root), [], {}, {}
        for depth, (ngrams, release_counts) in zip(depths, level_counts, strict=True):
            materialize, release_next_level = open_scratch_scope()
            with scratch_tables(
                spark, **_COMPRESSION_OPTIONS
            ) as materialize_for_smoothing:
                ngrams = join_in_passes(
                    builder.inheriting, ngrams, level, materialize_for_smoothing
                )
                release_counts()
                next_level = join_in_passes(
                    partial(builder.smoothed, depth), ngrams, level, materialize
                )
            weights.append(checkpointed(select_bundle_table(level, "weights")))
            if depth > 1:
                undecided[depth - 1] = materialize_for_pruning(
                    select_bundle_table(level, "undecided")
                )
                parents[depth - 1] = materialize_for_pruning(
                    select_bundle_table(next_level, "parents")
                )
            release_level()
            level, release_level = next_level, release_next_level

        remaining_weights = select_bundle_table(level, "weights")
        for depth in reversed(undecided):
            decided = materialize_for_pruning(
                builder.decided(depth, undecided[depth], parents[depth])
            )
            remaining_weights = remaining_weights.union(
                select_bundle_table(decided, "weights")
            )
            if depth > 1:
                parents[depth - 1] = parents[depth - 1].union(
                    select_bundle_table(decided, "parents")
                )
        return reduce(DataFrame.union, weights, checkpointed(remaining_weights))


def _collect_records(df: DataFrame) -> Records:
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def _score_cached(
    batches: Batches, tree: SuffixTree, counts: np.ndarray, codebook: Codebook
) -> Iterator[Columns]:
    """Yield each text's partial score from the cache, plus its packed tokens for the later joins."""
    matcher = NgramMatcher(tree.keys)
    log_counts = np.append(np.log10(counts + PSEUDOCOUNT) * (tree.keys[0] != START), 0)
    for batch in split_batches(batches):
        tokens = tokenize_texts(batch["text"])
        nodes = [level_nodes for level_nodes, _ in matcher.walk(tokens.symbols)]
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths - 1,
            "lift": np.add.reduceat(
                tree.lifts(tokens.symbols, nodes), tokens.offsets[:-1]
            ),
            "n_found": segment_sums(
                (nodes[0] >= 0) & (tokens.symbols != START), tokens.offsets
            ),
            "found_counts": np.add.reduceat(log_counts[nodes[0]], tokens.offsets[:-1]),
            **codebook.pack(tokens),
        }


def _decode_token_batches(batches: Batches, codebook: Codebook) -> Iterator[Records]:
    """Decode packed texts into one record per ``token``, with its code and ``row`` id."""
    for batch in split_batches(batches, "codes"):
        tokens = codebook.unpack(batch)
        row_ids = np.repeat(batch["row"].to_numpy(), tokens.lengths)
        yield {
            "token": tokens.symbols,
            "codes": unpack_field(batch, "codes"),
            "row": row_ids,
        }
