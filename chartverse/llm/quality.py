"""A text quality classifier based on learned subword embeddings.

Words, their character n-grams and the repetition patterns (shapes) of word n-grams are hashed into an embedding
table. A text's embeddings are mean-pooled, and a softmax layer produces class probabilities. Both layers are trained
jointly by stochastic gradient descent (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, octet_length, xxhash64

from chartverse.llm.arrays import sizes_to_offsets, concat_ranges, sum_runs
from chartverse.llm.frames import with_batch_column, map_texts, sanitized_text
from chartverse.llm.words import (
    HASH_MULTIPLIER,
    NON_SPACE,
    TokenizedTexts,
    hash_char_ngrams,
    split_words,
    hash_words,
)
from chartverse.operators.keyed import first_per_key

CLASSES = 2

# This feature is appended to every text so that empty texts also have an embedding.
END_OF_TEXT = 0

BAG_ENTRY = np.dtype([("feature", "<i4"), ("share", "<f4")])


@dataclass(frozen=True)
class Subwords:
    """A feature hasher that maps whitespace-delimited words, without normalization, to embedding table indices."""

    hash_bits: int = 18
    longest_ngram: int = 3
    shape_words: int = 4

    def of_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and feature index of every whole word and character n-gram."""
        _, word_ids, hashes = zip(
            (0, np.arange(len(vocabulary)), hash_words(vocabulary)),
            *hash_char_ngrams(vocabulary, self.longest_ngram),
        )
        return np.concatenate(word_ids), np.concatenate(
            [self._rows(chunk) for chunk in hashes]
        )

    def in_context(self, words: TokenizedTexts) -> np.ndarray:
        """Return two context features per word occurrence: its n-gram shape and its text's length bucket.

        A shape is a bitmask of which immediately preceding words equal the current word. Unlike the n-gram itself,
        it generalizes to words not seen in training.
        """
        positions = concat_ranges(np.zeros_like(words.counts), words.counts)
        shapes = np.ones(len(positions), np.int64)
        for lag in range(1, self.shape_words):
            shapes = 2 * shapes + (
                (words.ids == np.roll(words.ids, lag)) & (positions >= lag)
            )
        length_buckets = np.repeat(
            np.ceil(2 * np.log2(words.counts + 1)).astype(np.int64), words.counts
        )
        return self._rows(
            np.stack([shapes, -length_buckets]).view(np.uint64) * HASH_MULTIPLIER
        )

    def bags(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's distinct features and their relative frequencies as packed ``BAG_ENTRY`` records."""
        words = split_words(texts, NON_SPACE)
        word_ids, features = self.of_words(words.vocabulary)
        features = features[np.argsort(word_ids, kind="stable")]
        sizes = np.bincount(word_ids)
        offsets = sizes_to_offsets(sizes)
        contexts = self.in_context(words)
        bags = []
        for start, end in pairwise(words.offsets):
            ids = words.ids[start:end]
            doc_features = np.hstack(
                [
                    features[concat_ranges(offsets[ids], sizes[ids])],
                    *contexts[:, start:end],
                    END_OF_TEXT,
                ]
            )
            unique_features, counts = np.unique(doc_features, return_counts=True)
            bags.append(
                np.rec.fromarrays(
                    [unique_features, counts / len(doc_features)], BAG_ENTRY
                ).tobytes()
            )
        return pa.array(bags, pa.binary())

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.hash_bits)).astype(np.int32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample limits.

    Labelled rows are sampled in a deterministic pseudo-random order, up to ``max_rows`` and ``max_bytes``.
    """

    max_rows: int = 10_000
    max_bytes: int = 24 << 20
    dimensions: int = 8
    epochs: int = 5
    min_steps: int = 10_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    subwords: Subwords
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of class 1 for each text.

        Mean pooling commutes with the linear output layer, so each embedding is first reduced to a logit margin.
        """
        margins = (self.embeddings @ (self.output[1] - self.output[0])).astype(
            np.float64
        )
        words = split_words(texts, NON_SPACE)
        word_ids, features = self.subwords.of_words(words.vocabulary)
        contexts = self.subwords.in_context(words)
        word_margins = np.bincount(word_ids, margins[features])[words.ids] + margins[
            contexts
        ].sum(axis=0)
        totals = sum_runs(word_margins, words.offsets)
        counts = sum_runs(
            np.bincount(word_ids)[words.ids] + len(contexts), words.offsets
        )
        return pa.array(
            (1 + np.tanh((totals + margins[END_OF_TEXT]) / (counts + 1) / 2)) / 2
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    subwords: Subwords = Subwords(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train the classifier on a bounded sample of full texts whose ``doc_id`` has a ``label`` of 0 or 1.

    Other label values and ids with conflicting labels are ignored. Rows are deduplicated, and any text larger than
    ``max_bytes`` is excluded from the sample. With no training examples, the model scores every text 0.5.
    """

    def featurize(batch: pa.RecordBatch) -> pa.Table:
        return pa.table(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "bag": subwords.bags(batch["text"]),
            }
        )

    sample = map_texts(
        _sample(docs, labels, training), featurize, "draw long, label int, bag binary"
    ).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    bags = [np.frombuffer(packed.as_buffer(), BAG_ENTRY) for packed in sample["bag"]]
    return _train_sgd(
        [bags[row] for row in order],
        sample["label"].to_numpy()[order],
        subwords,
        training,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed independently from each full ``text``.

    Null and empty texts are also scored. All rows are preserved, including duplicates, and an existing ``score``
    column is overwritten.
    """
    return with_batch_column(docs, "score", "double", model.score)


def gradients(
    vectors: np.ndarray, weights: np.ndarray, output: np.ndarray, label: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one example's cross-entropy gradients with respect to its mean embedding and the ``output`` layer.

    The gradient for each row of ``vectors`` is the mean embedding's gradient scaled by that row's weight.
    """
    hidden = weights @ vectors
    logits = output @ hidden
    errors = np.exp(logits - logits.max())
    errors /= errors.sum()
    errors[label] -= 1
    return errors @ output, np.outer(errors, hidden)


def _sample(docs: DataFrame, labels: DataFrame, training: TrainingConfig) -> DataFrame:
    """Select the training sample using only ids and sizes, to avoid shuffling unsampled text."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("IF(min(label) = max(label), min(label), NULL) AS label"))
        .dropna()
    )
    texts = docs.select(
        "doc_id", xxhash64("doc_id", "text", lit(training.seed)).alias("draw"), "text"
    )
    doc_sizes = texts.select(
        "doc_id", "draw", octet_length(sanitized_text()).alias("size")
    )
    eligible = (
        doc_sizes.filter(col("size") <= training.max_bytes)
        .distinct()
        .join(doc_labels, "doc_id")
    )
    candidates = eligible.orderBy("draw").limit(training.max_rows).toArrow()
    selected = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= training.max_bytes
    ).select(["draw", "label"])
    sample = texts.join(broadcast(docs.sparkSession.createDataFrame(selected)), "draw")
    return first_per_key(sample, ["draw"], ["draw"])


def _train_sgd(
    bags: list[np.ndarray],
    labels: np.ndarray,
    subwords: Subwords,
    training: TrainingConfig,
) -> QualityModel:
    """Minimize cross-entropy one example at a time, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << subwords.hash_bits, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (CLASSES, training.dimensions)
    ).astype(np.float32)
    if not bags:
        return QualityModel(subwords, embeddings, output)

    epochs = max(training.epochs, training.min_steps // len(bags))
    examples = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    # Features in long texts have tiny weights and need large steps. AdaGrad shrinks each embedding's step size as its
    # squared gradients accumulate, so the large feature weights of short texts cannot make it diverge.
    grad_sq_sums = np.full(len(embeddings), 0.01, np.float32)
    for example, lr in zip(
        examples,
        np.linspace(training.learning_rate, 0, len(examples), dtype=np.float32),
    ):
        features = bags[example]["feature"].astype(np.intp)
        weights = bags[example]["share"]
        vectors = embeddings.take(features, axis=0)
        gradient, output_gradient = gradients(vectors, weights, output, labels[example])
        grad_sq_sums[features] = updated_sums = grad_sq_sums[
            features
        ] + weights**2 * (gradient @ gradient)
        embeddings[features] = vectors - np.outer(
            lr * weights / np.sqrt(updated_sums), gradient
        )
        output -= lr * output_gradient
    return QualityModel(subwords, embeddings, output)
