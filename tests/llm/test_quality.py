"""Test the quality classifier against reference calculations and on held-out documents. The junk text is synthetic."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from chartverse.llm.quality import (
    BAG_ENTRY,
    Subwords,
    TrainingConfig,
    fit_quality,
    gradients,
    score_quality,
)
from chartverse.llm.queries import language_id, language_model_scores, quality_scores
from chartverse.llm.tables import TABLE_SCHEMAS
from tests.compare import collect_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    index_by_id,
    make_docs_df,
    prose,
    stored,
    with_colliding_columns,
)

SHORT_TRAINING = TrainingConfig(min_steps=1000)


def make_junk_text(seed, num_words=40):
    return prose(seed, num_words).replace(" ", "$$$ ")


EXAMPLES = [
    (doc_id, prose(doc_id, 40) if doc_id % 2 else make_junk_text(doc_id))
    for doc_id in range(60)
]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(60)]


def fit(spark, examples=EXAMPLES, labels=LABELS, training=SHORT_TRAINING, partitions=3):
    docs_df = with_colliding_columns(make_docs_df(spark, examples, partitions))
    return fit_quality(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, label int"),
        training=training,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def reference_feature_bag(text):
    """Return each feature's relative frequency, hashing one feature at a time with arbitrary-precision integers."""
    words, hashes = re.findall(r"[^\x20\x09-\x0D]+", text), [0]

    def hash_values(*values, state=0):
        for value in values:
            state = (state + value) * 0x9E3779B97F4A7C15 % 2**64
        return state

    for position, word in enumerate(words):
        ngrams = [
            *word,
            *(
                f" {word} "[offset : offset + size]
                for size in (2, 3)
                for offset in range(len(word) + 3 - size)
            ),
        ]
        repeat_bits = "".join(
            str(int(lag <= position and words[position - lag] == word))
            for lag in range(4)
        )
        hashes += [
            xxhash.xxh64_intdigest(word.encode()),
            *(hash_values(*map(ord, ngram), state=1) for ngram in ngrams),
        ]
        hashes += [
            hash_values(int(repeat_bits, 2)),
            hash_values(-math.ceil(2 * math.log2(len(words) + 1))),
        ]
    return {
        feature: count / len(hashes)
        for feature, count in Counter(value >> 46 for value in hashes).items()
    }


def cross_entropy(vectors, frequencies, output_weights, label):
    logits = output_weights @ (frequencies @ vectors)
    return math.log(np.exp(logits).sum()) - logits[label]


def numerical_gradient(loss_fn, point):
    deltas = 1e-6 * np.eye(point.size).reshape(-1, *point.shape)
    return np.reshape(
        [(loss_fn(point + delta) - loss_fn(point - delta)) / 2e-6 for delta in deltas],
        point.shape,
    )


def test_features_match_reference_hashing():
    texts = [
        prose(100, 50, 3),
        make_junk_text(101),
        "so so so so so",
        *(text or "" for text in EDGE_CASE_TEXTS),
        "so",
    ]
    for text, bag_bytes in zip(texts, Subwords().bags(pa.array(texts)).to_pylist()):
        assert dict(np.frombuffer(bag_bytes, BAG_ENTRY).tolist()) == pytest.approx(
            reference_feature_bag(text)
        )


@pytest.mark.parametrize("label", [0, 1])
def test_gradients_match_finite_differences(label):
    rng = np.random.default_rng(label)
    vectors = rng.normal(size=(5, 3))
    frequencies = rng.dirichlet(np.ones(5))
    output_weights = rng.normal(size=(2, 3))
    grad_mean, grad_output = gradients(vectors, frequencies, output_weights, label)
    grad_vectors = numerical_gradient(
        lambda perturbed: cross_entropy(perturbed, frequencies, output_weights, label),
        vectors,
    )
    assert np.outer(frequencies, grad_mean) == pytest.approx(grad_vectors, abs=1e-8)
    expected = numerical_gradient(
        lambda perturbed: cross_entropy(vectors, frequencies, perturbed, label),
        output_weights,
    )
    assert grad_output == pytest.approx(expected, abs=1e-8)


def test_training_step_matches_numerical_gradient_update(spark):
    one_step_model = fit(
        spark, [(1, "a good text")], [(1, 1)], TrainingConfig(epochs=1, min_steps=1)
    )
    bag = reference_feature_bag("a good text")
    frequencies = np.array([*bag.values()])
    initial_vectors = np.zeros((len(bag), 8))
    grad = numerical_gradient(
        lambda perturbed: cross_entropy(
            perturbed, frequencies, one_step_model.output, 1
        ),
        initial_vectors,
    )
    expected = -0.5 * grad / np.sqrt(0.01 + (grad**2).sum(axis=1, keepdims=True))
    assert one_step_model.embeddings[[*bag]] == pytest.approx(expected, abs=1e-6)
    assert np.count_nonzero(one_step_model.embeddings) == expected.size


def test_scores_match_softmax_of_mean_embedding(model):
    texts = pa.array(
        [prose(100, 50), make_junk_text(101), *(text or "" for text in EDGE_CASE_TEXTS)]
    )
    for bag_bytes, score in zip(
        model.subwords.bags(texts).to_pylist(), model.score(texts).to_pylist()
    ):
        bag = np.frombuffer(bag_bytes, BAG_ENTRY)
        exp_logits = np.exp(
            model.output @ (bag["share"] @ model.embeddings[bag["feature"]])
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, model):
    examples = [
        *EXAMPLES,
        EXAMPLES[0],
        (None, "no id"),
        (70, "both"),
        (71, "null"),
        (72, "other"),
    ]
    labels = [
        *LABELS,
        LABELS[1],
        (None, 1),
        (70, 0),
        (70, 1),
        (71, None),
        (72, 7),
        (99, 1),
    ]
    assert np.array_equal(
        fit(spark, examples, labels, partitions=5).embeddings, model.embeddings
    )


@pytest.mark.parametrize("bound", [{"max_rows": 5}, {"max_bytes": 1500}])
def test_training_sample_respects_size_limits(spark, model, bound):
    limited_model = fit(spark, training=replace(SHORT_TRAINING, **bound))
    assert (
        0
        < np.count_nonzero(limited_model.embeddings)
        < np.count_nonzero(model.embeddings) / 3
    )


def test_handles_edge_case_and_long_texts(spark, model):
    long_text = f"{prose(0, 2000)} {make_junk_text(1, 600_000)}"
    docs_df = with_colliding_columns(
        make_docs_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, long_text)]
        )
    )
    scored_df = score_quality(docs_df, model).drop("text")
    rows = collect_records(scored_df)
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[0] == scores[1] and scores[None] < 0.5
    assert_colliding_columns_preserved(scored_df, "score")


def test_handles_empty_input(spark, model):
    assert collect_tuples(
        score_quality(make_docs_df(spark, [(1, "text")]), fit(spark, [], [])), "score"
    ) == [(0.5,)]
    assert score_quality(make_docs_df(spark, []), model).collect() == []


def test_row_with_null_id_is_not_held_out(spark, tmp_path):
    for table_name, rows in {
        "documents": [(None, "some text", "en", None, None)],
        "labels": [(None, 1, 0)],
    }.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[table_name]).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    for query in (quality_scores, language_id, language_model_scores):
        assert collect_tuples(query(spark, str(tmp_path)), "doc_id", "held_out") == [
            (None, False)
        ]


def test_held_out_accuracy(spark, sample_dir):
    rows_by_id = index_by_id(quality_scores(spark, sample_dir))
    assert len(rows_by_id) == len(stored(sample_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in stored(sample_dir, "labels")
        if rows_by_id[label.doc_id].held_out
    ]
    for quality in (0, 1):
        assert (
            fmean(
                rows_by_id[label.doc_id].predicted == quality
                for label in held_out
                if label.quality == quality
            )
            >= 0.8
        )
