"""Test the suffix tree model's normalization, context pruning and gain over a unigram baseline."""

import math
import random
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import queries
from shoplake.llm.language_model import fit_language_model, tokenize_texts
from shoplake.llm.suffix_tree import NgramMatcher
from tests.llm.corpora import create_corpus, edge_case_documents
from tests.support import assert_same_rows

FILLER_TOKENS = "e f g h".split()


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(train_docs, documents):
    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in documents:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), base_score


def reference_tree_scores(train_docs, documents, max_context):
    """Score documents using the full distribution of each token's longest retained context."""

    def iter_contexts(text):
        tokens = ["start", *tokenize(text)]
        for i in range(1, len(tokens)):
            yield [
                tuple(tokens[i - n : i]) for n in range(min(i, max_context) + 1)
            ], tokens[i]

    next_token_counts = defaultdict(Counter)
    for _, text in train_docs:
        for contexts, token in iter_contexts(text):
            for context in contexts:
                next_token_counts[context][token] += 1
    root = next_token_counts.pop(())
    smoothed_total = root.total() + 0.1 * (len(root) + 1)
    models = {(): {t: (root[t] + 0.1) / smoothed_total for t in [*root, "unknown"]}}
    retained = {()}
    for context in sorted(next_token_counts, key=len):
        counts, parent = next_token_counts[context], models[context[1:]]
        probs = {
            t: (n - 0.9 + 2 * parent[t]) / (counts.total() + 2)
            for t, n in counts.items()
            if n > 1
        }
        backoff = (1 - sum(probs.values())) / (1 - sum(parent[t] for t in probs))
        models[context] = model = {
            t: probs.get(t, backoff * p) for t, p in parent.items()
        }
        divergence = sum(p * math.log(p / parent[t]) for t, p in model.items())
        if counts.total() * divergence >= max(len(probs), 1):
            retained.update(context[n:] for n in range(len(context)))
    for doc_id, text in documents:
        score = 0.0
        for contexts, token in iter_contexts(text):
            model = models[max(retained.intersection(contexts), key=len)]
            score += math.log10(model.get(token, model["unknown"]))
        yield doc_id, score


@pytest.fixture(scope="module")
def next_word(spark):
    """Return P(word | context) for synthetic text where the word before "x" determines the next."""
    rng = random.Random(1)
    phrases = ["a x b", "c x d", *FILLER_TOKENS]
    train_docs = [(n, " ".join(rng.choices(phrases, k=40))) for n in range(200)]
    tree = fit_language_model(create_corpus(spark, train_docs), min_divergence=2.0).tree
    counts = Counter(token for _, text in train_docs for token in tokenize(text))

    def predict_probability(context, word):
        tokens = tokenize_texts(pa.array([f"{context} {word}"])).symbols
        nodes = [matches for matches, _ in NgramMatcher(tree.keys).walk(tokens)]
        unigram_prob = (counts[word.encode() or None] + 0.1) / (
            counts.total() + 0.1 * (len(counts) + 1)
        )
        return unigram_prob * 10 ** tree.lifts(tokens, nodes)[len(context.split()) + 1]

    return predict_probability


@pytest.mark.parametrize(
    "context", ["", "a", "a x", "e c x", "unseen x", "e f g h", "unseen"]
)
def test_next_token_probabilities_sum_to_one(next_word, context):
    vocabulary = [*"abcdx", *FILLER_TOKENS, "unseen", ""]
    assert sum(next_word(context, word) for word in vocabulary) == pytest.approx(1)


def test_retains_only_informative_contexts(next_word):
    assert next_word("unseen x", "b") == pytest.approx(0.5, abs=0.05)
    assert next_word("a x", "b") > 0.98 and next_word("c x", "b") < 0.02
    assert next_word("e a x", "b") == next_word("unseen a x", "b")
    assert next_word("e f", "g") == next_word("unseen f", "g")


@pytest.mark.parametrize(
    "max_context, share", [(3, 0.0), (3, 0.005), (3, 1.0), (0, 0.005)]
)
def test_scores_match_reference_regardless_of_cache_share(spark, max_context, share):
    rng = random.Random(2)
    phrases = [
        "a x b",
        "c x d",
        "a y x d",
        *FILLER_TOKENS,
        *(f"p{n} q{n}" for n in range(40)),
    ]
    weights = [1 / rank for rank in range(1, len(phrases) + 1)]
    texts = [
        " ".join(rng.choices(phrases, weights, k=rng.randrange(30))) for _ in range(200)
    ]
    documents = [
        *enumerate(texts),
        (0, texts[0]),
        (None, None),
        (None, "unseen a x unseen"),
    ]
    model = fit_language_model(
        create_corpus(spark, documents[:150]), max_context, share
    )
    rows = (
        model.score(create_corpus(spark, documents)).select("doc_id", "score").collect()
    )
    assert_same_rows(
        rows, reference_tree_scores(documents[:150], documents, max_context)
    )


def test_learns_phrase_seen_twice_in_millions_of_tokens(spark):
    phrase = [(0, "p q r s")]
    filler = [(n, "e f g h " * 2_500) for n in range(1, 450)]
    model = fit_language_model(create_corpus(spark, [*filler, *phrase, *phrase]))
    assert model.train_tokens > 4_000_000
    row = model.score(create_corpus(spark, phrase)).first()
    assert row.base_score < -25 and row.score > -5


def measure_shuffle_rows(spark, action):
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group = str(uuid.uuid4())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_ngrams_and_matches_are_not_shuffled_as_individual_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(1000)]
    docs = create_corpus(spark, list(enumerate(texts * 2)))
    rows, shuffle_row_count = measure_shuffle_rows(
        spark, lambda: fit_language_model(docs, cache_share=0.001).score(docs).collect()
    )
    assert all(row.score > row.base_score / 2 for row in rows)
    assert shuffle_row_count < sum(row.n_tokens for row in rows) / 10


def test_hot_ngrams_are_counted_exactly_across_buckets(spark):
    rng = random.Random(4)
    phrases = [
        "a b c d " * 8,
        "a a a a a a",
        *(f"p{n} c d" for n in range(30)),
        *FILLER_TOKENS,
    ]
    documents = [(n, " ".join(rng.choices(phrases, k=150))) for n in range(120)]
    model = fit_language_model(create_corpus(spark, documents[:100]), cache_share=0.002)
    rows = (
        model.score(create_corpus(spark, documents)).select("doc_id", "score").collect()
    )
    assert all(map(len, model.tree.hot)) and model.uncached is not None
    assert_same_rows(rows, reference_tree_scores(documents[:100], documents, 3))


def test_tokenizer_distinguishes_words_differing_only_in_length_or_last_byte():
    words = [
        fill * n + end for n in range(1, 140) for fill in "\0a" for end in ("", "b")
    ]
    first, second = (
        tokenize_texts(pa.array([" ".join(words), "\n".join(words)]))
        .to_lists()
        .to_pylist()
    )
    assert first == second and len(set(first)) == len(words) + 2


@pytest.mark.parametrize(
    "training", [edge_case_documents()[::2], []], ids=["odd", "empty"]
)
def test_edge_case_documents_match_reference_unigram_scores(spark, training):
    model = fit_language_model(create_corpus(spark, training))
    rows = model.score(create_corpus(spark, edge_case_documents())).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        reference_unigram_scores(training, edge_case_documents()),
    )
    assert all(-np.inf < row.score <= 0 for row in rows)
    assert model.score(create_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_scoring_job_outperforms_unigram_baseline_on_held_out_documents(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = queries.lm_scoring(spark, data_dir).collect()
    documents = queries.read_texts(spark, data_dir).collect()
    train_docs = [row for row in documents if zlib.crc32(str(row.doc_id).encode()) % 10]
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_same_rows(actual, reference_unigram_scores(train_docs, documents))
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
