"""Test the class-based n-gram model against independently computed likelihoods and probabilities."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from chartverse.llm.class_ngrams import (
    BROADCAST_WORD_BYTES,
    ClusteringConfig,
    fit_class_model,
    score_texts,
)
from chartverse.llm.exchange import END, POOL, exchange, move_gains
from chartverse.llm.queries import language_model_scores
from tests.compare import collect_records, collect_tuples
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    TINY_BATCHES,
    assert_colliding_columns_preserved,
    index_by_id,
    make_docs_df,
    prose,
    stored,
    with_colliding_columns,
)

GRAMMAR = [
    ["the", "a", "one"],
    ["cat", "dog", "hen", "fox", "elk", "yak"],
    ["runs", "sleeps", "eats", "hides"],
]
SMALL_CLUSTERING = ClusteringConfig(classes=5, core_words=9, sweeps=20)
SMALL_BROADCAST_SETTINGS = {
    "spark.chartverse.maxBroadcastBytes": str(5 * BROADCAST_WORD_BYTES)
}


def make_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in GRAMMAR * count)


TRAINING_TEXTS = [
    *(make_sentences(seed, seed % 7) for seed in range(60)),
    *EDGE_CASE_TEXTS,
    "so so so The end",
    "x" * 99,
    "x" * 99,
]


def tokenize(text):
    """Lowercase and split on whitespace (both ASCII only), then append ``None`` as the end-of-text token."""
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        None,
    ]


def log_likelihood(bigrams, class_of):
    pair_counts, totals = Counter(), Counter()
    for (left, right), count in bigrams.items():
        pair_counts[class_of[left], class_of[right]] += count
        totals[class_of[left]] += count
    return sum(
        count * math.log(count / totals[left] / totals[right])
        for (left, right), count in pair_counts.items()
    )


def reference_model(training_texts, class_of, num_classes, order):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    transition_counts = defaultdict(Counter)

    def extract_ngrams(text):
        class_ids = [END] * order + [
            class_of.get(token, POOL) for token in tokenize(text)
        ]
        return [
            (tuple(class_ids[i - order + 1 : i]), class_ids[i])
            for i in range(order, len(class_ids))
        ]

    for history, word_class in (
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ):
        for start in range(order):
            transition_counts[history[start:]][word_class] += 1

    def transition_prob(history, word_class):
        next_counts = transition_counts[history]
        lower_order_prob = (
            transition_prob(history[1:], word_class) if history else 1 / num_classes
        )
        return (
            (next_counts[word_class] + len(next_counts) * lower_order_prob)
            / (next_counts.total() + len(next_counts))
            if next_counts
            else lower_order_prob
        )

    def emission_prob(token, word_class):
        smoothed_counts = [
            count + 1 for word, count in counts.items() if class_of[word] == word_class
        ]
        return (counts[token] + 1) / (sum(smoothed_counts) + (word_class == POOL))

    return lambda text: sum(
        math.log10(
            transition_prob(history, word_class) * emission_prob(token, word_class)
        )
        for token, (history, word_class) in zip(tokenize(text), extract_ngrams(text))
    )


def fit(spark, texts=TRAINING_TEXTS, order=3):
    return fit_class_model(
        with_colliding_columns(make_docs_df(spark, enumerate(texts))),
        order,
        SMALL_CLUSTERING,
    )


def get_word_classes(model):
    return dict(collect_tuples(model.lexicon.table, "word", "word_class")) | {None: END}


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_move_gains_equal_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    tokens = rng.integers(12, size=150).tolist()
    class_of = rng.integers(4, size=12)
    bigrams = Counter(pairwise(tokens + tokens[:1]))
    membership = np.eye(5)[class_of]
    matrix = np.array(
        [[bigrams[left, right] for right in range(12)] for left in range(12)]
    )
    off_diagonal = matrix * (1 - np.eye(12))
    for word, current_class in enumerate(class_of):
        context_counts = (
            off_diagonal.T[[word]] @ membership,
            off_diagonal[[word]] @ membership,
            matrix[word, [word]],
        )
        likelihoods = [
            log_likelihood(bigrams, dict(enumerate(class_of)) | {word: target})
            for target in range(5)
        ]
        [gains] = move_gains(
            membership.T @ matrix @ membership, current_class, *context_counts
        )
        assert gains == pytest.approx(
            np.array(likelihoods) - likelihoods[current_class]
        )


def test_exchange_converges_to_local_optimum():
    tokens = np.random.default_rng(1).integers(14, size=400).tolist()
    bigrams = Counter(pairwise(tokens + tokens[:1]))
    matrix = np.array(
        [[bigrams[left, right] for right in range(14)] for left in range(14)], float
    )
    class_of, pair_counts = exchange(matrix, classes=5, sweeps=100)
    assert np.array_equal(
        pair_counts, np.eye(5)[class_of].T @ matrix @ np.eye(5)[class_of]
    )
    candidates = [
        dict(enumerate(class_of)) | {word: target}
        for word in range(2, 14)
        for target in range(2, 5)
    ]
    assert max(
        log_likelihood(bigrams, candidate) for candidate in candidates
    ) == pytest.approx(log_likelihood(bigrams, class_of))


def test_classes_match_parts_of_speech_including_non_core_words(model):
    class_of = get_word_classes(model)
    assert sorted([*{class_of[word] for word in words}] for words in GRAMMAR) == [
        [2],
        [3],
        [4],
    ]


def test_non_core_words_are_assigned_to_best_class(model):
    tokens = [token for text in TRAINING_TEXTS for token in tokenize(text)]
    bigrams = Counter(pairwise([None, *tokens]))
    counts = Counter(filter(None, tokens))
    class_of = get_word_classes(model)
    assert dict(collect_tuples(model.lexicon.table, "word", "n")) == counts
    non_core_words = sorted(counts, key=lambda word: (-counts[word], word))[
        SMALL_CLUSTERING.core_words :
    ]
    pooled_classes = class_of | dict.fromkeys(non_core_words, POOL)
    for word in non_core_words:
        likelihoods = {
            target: log_likelihood(bigrams, pooled_classes | {word: target})
            for target in range(POOL, SMALL_CLUSTERING.classes)
        }
        assert likelihoods[class_of[word]] == pytest.approx(
            max(likelihoods.values()) if counts[word] > 1 else likelihoods[POOL]
        )


@pytest.mark.parametrize(
    ("order", "settings"),
    [
        (1, {}),
        (2, NO_BROADCASTS),
        (3, {}),
        (3, SMALL_BROADCAST_SETTINGS | TINY_BATCHES),
    ],
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, model, configure, order, settings
):
    configure(settings)
    fitted = fit(spark, TRAINING_TEXTS[::-1], order)
    assert get_word_classes(fitted) == get_word_classes(model)
    texts = [
        *TRAINING_TEXTS[-20:],
        make_sentences(99, 9),
        "The unseen YAK runs runs unseen",
    ]
    result = index_by_id(score_texts(make_docs_df(spark, enumerate(texts)), fitted))
    reference_score = reference_model(
        TRAINING_TEXTS, get_word_classes(fitted), SMALL_CLUSTERING.classes, order
    )
    for doc_id, text in enumerate(texts):
        row, tokens = result[doc_id], tokenize(text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            len(tokens) - tokens.count("unseen"),
        )
        assert (row.score, row.perplexity) == pytest.approx(
            (reference_score(text), 10 ** (-reference_score(text) / len(tokens)))
        )


def test_token_probabilities_sum_to_one(spark):
    unigram_model = fit(spark, order=1)
    result = index_by_id(
        score_texts(
            make_docs_df(
                spark, enumerate(["unseen", *get_word_classes(unigram_model)])
            ),
            unigram_model,
        )
    )
    end_score = result.pop(len(result) - 1).score
    assert 10**end_score + sum(
        10 ** (row.score - end_score) for row in result.values()
    ) == pytest.approx(1)


def test_word_order_affects_score(spark, model):
    text = make_sentences(100, 20)
    result = index_by_id(
        score_texts(
            make_docs_df(spark, [(0, text), (1, " ".join(text.split()[::-1]))]), model
        )
    )
    assert (
        result[0].score
        > result[0].unigram_score
        == pytest.approx(result[1].unigram_score)
    )
    assert result[1].score < result[1].unigram_score


def test_handles_duplicate_rows_colliding_columns_and_long_text(spark, configure):
    configure(SMALL_BROADCAST_SETTINGS)
    docs = with_colliding_columns(
        make_docs_df(spark, [(1, "a cat"), (1, "a cat"), (None, prose(0, 900_000, 6))])
    )
    fitted = fit_class_model(docs, clustering=SMALL_CLUSTERING)
    scored = score_texts(docs.selectExpr("*", "7 AS row_id", "8 AS classes"), fitted)
    assert collect_tuples(scored, "doc_id", "n_known", "row_id", "classes") == [
        (None, 900_001, 7, 8),
        *[(1, 3, 7, 8)] * 2,
    ]
    assert_colliding_columns_preserved(scored, "score")
    assert (
        len(
            collect_records(
                score_texts(docs.filter("doc_id = 1").select("text"), fitted)
            )
        )
        == 2
    )


def test_empty_inputs(spark, model):
    [row] = collect_records(
        score_texts(make_docs_df(spark, [(1, "two words")]), fit(spark, []))
    )
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert score_texts(make_docs_df(spark, []), model).collect() == []


def test_scores_sample_documents(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    result = index_by_id(language_model_scores(spark, sample_dir))
    held_out = {
        doc.doc_id for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc in docs
        if doc.doc_id not in held_out
        for token in tokenize(doc.text)
    )
    total = counts.total()
    assert len(result) == len(docs)
    for doc in docs:
        row, frequencies = result[doc.doc_id], [
            counts[token] for token in tokenize(doc.text)
        ]
        assert [*row.values()][1:5] == [
            doc.doc_id in held_out,
            len(frequencies),
            np.count_nonzero(frequencies),
            total,
        ]
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies)
        )
    assert sum(
        result[doc_id].score > result[doc_id].base_score for doc_id in held_out
    ) >= 0.8 * len(held_out)
