"""Build a probabilistic suffix tree and compute its adjustments to token log probabilities.

Based on Ron, Singer and Tishby, "The power of amnesia" (1996). Level n of the tree is a packed
table of the repeated n-grams of n + 1 tokens. Each n-gram is both a context and a continuation of
its prefix. Like a word, it is identified by a 64-bit hash, its ``key``.

A context's distribution is stored as log10 ratios to the distribution of its parent, the context
without its oldest token. Every token gets the context's ``backoff``, which normalizes the
distribution, and an explicitly stored continuation also gets its ``gain``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import lengths_to_offsets, segment_sums
from shoplake.llm.documents import Batches, Columns
from shoplake.llm.hashing import GOLDEN_RATIO_64, HashIndex, mix64
from shoplake.llm.packed import (
    Bundle,
    Records,
    sum_by_key,
    argsort_by_key,
    chosen,
    concat_records,
    pack_by_bucket,
    rebatch_records,
    assign_buckets,
    pack_records,
    select_bundle_table,
    unpacked,
)

# Boundary tokens around every text. Only END is ever predicted; word tokens are hashes.
START, END = 0, 1

# Sentinel key meaning "no n-gram".
NO_STRING = 2

# Additive smoothing at the root, applied to every known token and to one unknown token.
PSEUDOCOUNT = 0.1

# Smoothing: the discount on each stored continuation's count, and the parent context's weight.
DISCOUNT = 0.9
PRIOR_TOKENS = 2.0

# Bucket id for the weights that are sent to every task.
CACHED = -1

_WEIGHT_FIELDS = ["key", "depth", "count", "gain", "backoff"]
_INHERITANCE_BUNDLE = Bundle(
    strings=["key", "count", "home", "context", "inherited", "parent"]
)

# ``doubtful`` is the n-gram's context, or NO_STRING if that context meets the divergence threshold.
_PROPAGATED_FIELDS = ["key", "count", "home", "probability", "doubtful"]

# Undecided contexts are packed with their n-grams, which are contiguous, ``n_listed`` per context.
_NGRAM_FIELDS = ["key", "home", "gain"]
_CONTEXT_FIELDS = ["context", "context_home", "backoff", "parent", "n_listed"]

_ROOT_BUNDLE = Bundle(weights=_WEIGHT_FIELDS, strings=_PROPAGATED_FIELDS)
_DECIDED_BUNDLE = Bundle(weights=_WEIGHT_FIELDS, parents=["context"])
_LEVEL_BUNDLE = Bundle(
    weights=_WEIGHT_FIELDS,
    parents=["context"],
    undecided=[*_NGRAM_FIELDS, *_CONTEXT_FIELDS],
    strings=_PROPAGATED_FIELDS,
)


def extended(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the n-gram keys after prepending one token to each n-gram."""
    return mix64(keys.view(np.uint64) + GOLDEN_RATIO_64).view(np.int64) + tokens


@dataclass(frozen=True)
class SuffixTreeBuilder:
    """Smooths and prunes n-gram counts, level by level, in ``level_buckets`` buckets.

    Each level is a ``Bundle``. Its ``strings`` table feeds the next level, and its ``weights`` are
    the log probability adjustments of retained contexts: an n-gram can have a ``gain`` as a
    continuation and a ``backoff`` as a context. Unigrams and cached n-grams also have a ``count``.

    Weights of n-grams seen at least ``cached_count`` times go to the ``CACHED`` bucket. For any
    other n-gram, ``home`` is the bucket (out of ``buckets``) of its shortest suffix seen fewer than
    ``hot_count`` times. This colocates all uncached n-grams that end at the same text position.
    """

    max_context: int
    min_count: int
    min_divergence: float
    cached_count: int
    hot_count: int
    buckets: int
    level_buckets: int

    def root(self, tokens: DataFrame, total_mass: float) -> DataFrame:
        """Build level 0 from the ``key`` and ``count`` of every token."""

        def build_partition(batches: Batches) -> Batches:
            records = (
                {name: batch[name].to_numpy() for name in ("key", "count")}
                for batch in batches
            )
            for root in rebatch_records(records):
                root["home"] = assign_buckets(root["key"], self.buckets)
                root["probability"] = (root["count"] + PSEUDOCOUNT) / total_mass
                root["doubtful"] = np.full(len(root["key"]), NO_STRING)
                counts = _weights(
                    root["key"], 0, self._weight_homes(root), count=root["count"]
                )
                ngrams = self._dealt(
                    chosen(root, root["count"] >= self.min_count), "key"
                )
                yield _ROOT_BUNDLE.rows(
                    weights=_pack_weights_by_bucket([counts]), strings=ngrams
                )

        return tokens.mapInArrow(build_partition, _ROOT_BUNDLE.schema)

    def inheriting(self, ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
        """Replace each n-gram's ``suffix`` with fields looked up in the ``lower_order`` n-grams.

        These are the last token's ``inherited`` probability, a ``home`` bucket, and the ``parent``
        of the n-gram's context if that parent is below the divergence threshold.
        """
        return select_bundle_table(
            _INHERITANCE_BUNDLE.of_buckets(ngrams, lower_order, self._inherit),
            "strings",
        )

    def smoothed(
        self, depth: int, ngrams: DataFrame, lower_order: DataFrame
    ) -> DataFrame:
        """Build a level from ``inheriting`` output, looking up each ``context`` in ``lower_order``.

        A context is retained if its count times its Kullback-Leibler divergence from its parent, in
        nats, is at least ``min_divergence`` per stored continuation. The level also contains the
        ``parents`` that these contexts require, and the remaining contexts as ``undecided``.
        """
        contexts = lower_order.select("bucket", "key", "count", "home")
        return _LEVEL_BUNDLE.of_buckets(ngrams, contexts, partial(self._smooth, depth))

    def decided(
        self, depth: int, undecided: DataFrame, parents: DataFrame
    ) -> DataFrame:
        """Return ``weights`` and ``parents`` of the undecided contexts that longer ones require."""

        def retain_required(level: Records, required: Records) -> dict:
            index = HashIndex(sum_by_key(required, "context")["context"])
            return self._retained(
                depth, _filter_contexts(level, index.find(level["context"]) >= 0)
            )

        return _DECIDED_BUNDLE.of_buckets(undecided, parents, retain_required)

    def _inherit(self, ngrams: Records, suffixes: Records) -> dict:
        # A hot n-gram has several partial counts, which must be summed.
        order, group_offsets = argsort_by_key(ngrams["key"])
        counts = np.zeros(len(order), np.int64)
        counts[order[group_offsets[:-1]]] = segment_sums(
            ngrams["count"][order], group_offsets
        )
        suffix_idx = HashIndex(suffixes["key"]).find(ngrams["suffix"])
        valid_idx = np.flatnonzero(
            (counts >= max(self.min_count, 1)) & (suffix_idx >= 0)
        )
        keys = ngrams["key"][valid_idx]
        suffix_idx = suffix_idx[valid_idx]
        has_hot_suffix = suffixes["count"][suffix_idx] >= self.hot_count
        ngrams = {
            "key": keys,
            "count": counts[valid_idx],
            "home": np.where(
                has_hot_suffix,
                assign_buckets(keys, self.buckets),
                suffixes["home"][suffix_idx],
            ),
            "context": ngrams["context"][valid_idx],
            "inherited": suffixes["probability"][suffix_idx],
            "parent": suffixes["doubtful"][suffix_idx],
        }
        return {"strings": self._dealt(ngrams, "context")}

    def _smooth(self, depth: int, ngrams: Records, contexts: Records) -> dict:
        order, group_offsets = argsort_by_key(ngrams["context"])
        context_idx = HashIndex(contexts["key"]).find(
            ngrams.pop("context")[order[group_offsets[:-1]]]
        )
        ngrams = chosen(
            ngrams, order[np.repeat(context_idx >= 0, np.diff(group_offsets))]
        )
        contexts = chosen(contexts, context_idx[context_idx >= 0])
        n_listed = np.diff(group_offsets)[context_idx >= 0]
        group_starts = lengths_to_offsets(n_listed)[:-1]

        parent_prob = ngrams.pop("inherited")
        parents = ngrams.pop("parent")
        smoothed_counts = ngrams["count"] - DISCOUNT + PRIOR_TOKENS * parent_prob
        prob = smoothed_counts / np.repeat(contexts["count"] + PRIOR_TOKENS, n_listed)
        backoff_mass = 1 - np.add.reduceat(prob, group_starts)
        backoff_ratio = backoff_mass / (1 - np.add.reduceat(parent_prob, group_starts))
        divergence = np.add.reduceat(prob * np.log(prob / parent_prob), group_starts)
        divergence = contexts["count"] * (
            divergence + backoff_mass * np.log(backoff_ratio)
        )
        is_retained = divergence >= self.min_divergence * n_listed

        level = {
            "key": ngrams["key"],
            "home": self._weight_homes(ngrams),
            "gain": np.log10(prob / parent_prob / np.repeat(backoff_ratio, n_listed)),
            "context": contexts["key"],
            "context_home": self._weight_homes(contexts),
            "backoff": np.log10(backoff_ratio),
            "parent": parents[group_starts],
            "n_listed": n_listed,
        }
        cached = chosen(ngrams, np.flatnonzero(level["home"] == CACHED))
        counts = _weights(cached["key"], depth, CACHED, count=cached["count"])
        tables = self._retained(depth, _filter_contexts(level, is_retained), counts)
        if depth < self.max_context:
            bucket = assign_buckets(contexts["key"][:1], self.level_buckets).max(
                initial=0
            )
            tables["undecided"] = pack_records(
                _filter_contexts(level, ~is_retained), bucket
            )
            undecided_keys = np.repeat(
                np.where(is_retained, NO_STRING, contexts["key"]), n_listed
            )
            ngrams |= {"probability": prob, "doubtful": undecided_keys}
            tables["strings"] = self._dealt(ngrams, "key")
        return tables

    def _retained(self, depth: int, level: Records, *extra_weights: Records) -> dict:
        contexts = level["context"]
        parents = level["parent"][level["parent"] != NO_STRING]
        gains = _weights(level["key"], depth, level["home"], gain=level["gain"])
        backoffs = _weights(
            contexts, depth - 1, level["context_home"], backoff=level["backoff"]
        )
        return {
            "weights": _pack_weights_by_bucket([gains, backoffs, *extra_weights]),
            "parents": self._dealt(
                sum_by_key({"context": parents}, "context"), "context"
            ),
        }

    def _dealt(self, records: Records, key_field: str) -> Columns:
        return pack_by_bucket(
            records, assign_buckets(records[key_field], self.level_buckets)
        )

    def _weight_homes(self, ngrams: Records) -> np.ndarray:
        return np.where(ngrams["count"] >= self.cached_count, CACHED, ngrams["home"])


class NgramMatcher:
    """Matches the n-grams of the given levels against a token stream of complete texts.

    An n-gram is only looked up where its suffix matched at the previous level.
    """

    def __init__(self, keys: Sequence[np.ndarray]) -> None:
        self.levels = [HashIndex(level) for level in keys]

    def walk(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per level, yield the index of the n-gram ending at each token (or -1) and lookup keys."""
        for ends, keys, match_idx in self._steps(tokens):
            nodes = np.full(len(tokens), -1)
            nodes[ends] = match_idx
            yield nodes, keys

    def shortest_misses(self, tokens: np.ndarray) -> np.ndarray:
        """Return the key of the shortest unmatched n-gram ending at each token, or NO_STRING."""
        unmatched_keys = np.empty_like(tokens)
        for ends, keys, match_idx in self._steps(tokens):
            unmatched_keys[ends] = np.where(match_idx < 0, keys, NO_STRING)
        return unmatched_keys

    def _steps(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        ends = np.arange(len(tokens))
        keys = tokens
        first_tokens = tokens
        for length, index in enumerate(self.levels, 1):
            match_idx = index.find(keys)
            yield ends, keys, match_idx
            extendable_idx = np.flatnonzero((match_idx >= 0) & (first_tokens != START))
            ends = ends[extendable_idx]
            first_tokens = tokens[ends - length]
            keys = extended(keys[extendable_idx], first_tokens)


@dataclass(frozen=True)
class SuffixTree:
    """An in-memory cache for tasks, holding each level's frequent n-grams in ascending key order.

    ``gains`` and ``backoffs`` are 0 where the context was pruned, and both have a trailing 0 for
    uncached n-grams. ``hot`` holds the keys that are too frequent for a single bucket.
    """

    keys: list[np.ndarray]
    gains: list[np.ndarray]
    backoffs: list[np.ndarray]
    hot: list[np.ndarray]

    @classmethod
    def fetch(cls, weights: DataFrame, longest: int, hot_count: int) -> "SuffixTree":
        """Collect the cached n-grams of up to ``longest`` tokens from the weights of all levels."""
        cached = unpacked(weights.filter(F.col("bucket") == CACHED).toArrow())
        depths = cached.pop("depth")
        tree = cls([], [], [], [])
        for depth in range(longest):
            level = sum_by_key(chosen(cached, depths == depth), "key")
            tree.keys.append(level["key"])
            tree.gains.append(np.append(level["gain"], 0))
            tree.backoffs.append(np.append(level["backoff"], 0))
            tree.hot.append(level["key"][level["count"] >= hot_count])
        return tree

    def lifts(self, tokens: np.ndarray, nodes: Sequence[np.ndarray]) -> np.ndarray:
        """Return the cached n-grams' adjustment to each token's unigram log probability.

        Over all n-grams, this is the sum of the log ratios on the path from the root to the token's
        longest retained context. ``nodes`` holds the ``NgramMatcher`` matches for each level.
        """
        adjustments = np.zeros(len(tokens))
        for match_idx, gains, backoffs in zip(
            nodes, self.gains, self.backoffs, strict=True
        ):
            adjustments[1:] += gains[match_idx[1:]] + backoffs[match_idx[:-1]]
        return adjustments


def _filter_contexts(level: Records, selection: np.ndarray) -> Records:
    """Filter a level to the contexts selected by a boolean mask, along with their n-grams."""
    ngram_idx, selection = map(
        np.flatnonzero, (np.repeat(selection, level["n_listed"]), selection)
    )
    return {
        name: level[name][ngram_idx if name in _NGRAM_FIELDS else selection]
        for name in level
    }


def _weights(
    keys: np.ndarray, depth: int, bucket: np.ndarray | int, **overrides: np.ndarray
) -> Records:
    zeros = np.zeros(len(keys), np.int16)
    base_fields = {"key": keys, "depth": zeros + depth, "home": zeros + bucket}
    return dict.fromkeys(_WEIGHT_FIELDS, zeros) | base_fields | overrides


def _pack_weights_by_bucket(parts: list[Records]) -> Columns:
    weights = concat_records(parts)
    buckets = weights.pop("home")
    return pack_by_bucket(weights, buckets)
