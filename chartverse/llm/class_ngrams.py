"""Score texts with a class-based n-gram model (Brown et al., "Class-Based n-gram Models of Natural Language", 1992).

A token's probability is P(class | preceding classes) * P(token | class). Texts are split on ASCII whitespace, with
A to Z lowercased, and an end token is appended to each text.

Classes are assigned by exchange clustering in two steps. The most frequent words are reassigned one at a time using
exact bigram counts. All other words then move to their best class in parallel, each in the task that holds its
neighbours. Counts cover all training texts and no word is pruned: the vocabulary is stored as a table, and each task
holds a bounded subset in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    floor,
    lit,
    log2,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from chartverse.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    slices_by_weight,
    sum_runs,
)
from chartverse.llm.exchange import END, POOL, best_classes, exchange
from chartverse.llm.frames import (
    with_batch_column,
    map_texts,
    settle,
    compute_histogram,
    unnest_rows,
    sanitized_text,
    nest_rows,
)
from chartverse.llm.rare_words import look_up_rare_words
from chartverse.llm.saved_models import SavedModel
from chartverse.llm.words import LOWER_NON_SPACE, TokenizedTexts, split_words
from chartverse.operators.frames import get_broadcast_limit

# Class ids are stored as bytes. This sentinel marks a word pending lookup, or a word adjacent to itself.
NO_CLASS = 255

# Only words up to this many bytes are broadcast, so the number of words bounds task memory.
MAX_BROADCAST_WORD_LENGTH = 48
BROADCAST_WORD_BYTES = MAX_BROADCAST_WORD_LENGTH + 16

MAX_TABLE_CELLS = 1 << 24
WORDS_PER_BATCH = 1024

ENCODED_TEXT_TYPE = pa.struct(
    {
        "classes": pa.binary(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "rare": pa.list_(pa.string()),
    }
)
SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "unigram_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class ClusteringConfig:
    """Exchange clustering settings.

    The ``core_words`` most frequent words are reassigned for up to ``sweeps`` passes. Words that occur fewer than
    ``min_count`` times are not reassigned.
    """

    classes: int = 64
    core_words: int = 1024
    sweeps: int = 4
    min_count: int = 2


@dataclass(frozen=True)
class Lexicon:
    """Training vocabulary.

    ``table`` has every ``word`` with its count ``n`` and ``word_class``. ``held`` is the broadcast subset of the most
    frequent words.
    """

    table: DataFrame
    held: pa.Table
    words: int
    texts: int


@dataclass(frozen=True)
class ClassModel:
    """Class n-gram model, where ``transitions[..., a, b]`` is the probability of class ``b`` after ``..., a``.

    ``tokens`` and ``types`` hold the total and distinct token counts per class. Counts use add-one smoothing, and
    all unseen words share one extra type in the pool class, so token probabilities sum to one.
    """

    lexicon: Lexicon
    transitions: np.ndarray
    tokens: np.ndarray
    types: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.tokens.sum())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. It contains every training word, so redact secrets before training."""
        values = {"words": self.lexicon.words, "texts": self.lexicon.texts}
        arrays = {
            "transitions": self.transitions,
            "tokens": self.tokens,
            "types": self.types,
        }
        SavedModel(
            "class n-gram", values, arrays, {"lexicon": self.lexicon.table}
        ).write(spark, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ClassModel:
        """Load a saved model. The broadcast lexicon is sized to this session's limit, which does not affect scores."""
        saved = SavedModel.read(spark, path, "class n-gram")
        table = saved.tables["lexicon"]
        return ClassModel(
            Lexicon(table, _collect_broadcast_words(table), **saved.values),
            **saved.arrays,
        )


def fit_class_model(
    docs: DataFrame, order: int = 3, clustering: ClusteringConfig = ClusteringConfig()
) -> ClassModel:
    """Fit a model on the full ``text`` of every row. Null texts are treated as empty, and duplicates count each time.

    ``order`` is the length of the class n-grams. Empty input produces a model with an empty vocabulary.
    """
    n_classes = clustering.classes
    if not (
        POOL + 1 < n_classes <= NO_CLASS
        and order > 0
        and n_classes**order <= MAX_TABLE_CELLS
    ):
        raise ValueError(
            f"use 3 to {NO_CLASS} classes, and an order that gives at most {MAX_TABLE_CELLS} n-grams"
        )
    texts = docs.select(sanitized_text().alias("text"))
    table = settle(_assign_classes(texts, clustering), "lexicon")

    class_sizes = table.groupBy("word_class").count().toArrow()
    types = np.zeros(n_classes, np.int64)
    types[class_sizes["word_class"].to_numpy()] = class_sizes["count"].to_numpy()
    lexicon = Lexicon(
        table,
        _collect_broadcast_words(table),
        words=int(types.sum()),
        texts=texts.count(),
    )
    types[[END, POOL]] += 1

    def encode_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return _ngram_indices(
            *_fill_rare_classes(batch["classes"], batch["answers"]), n_classes, order
        )

    ngrams = compute_histogram(
        _encode_texts(texts, lexicon).select("classes", "answers"),
        encode_ngrams,
        n_classes**order,
    )
    tokens = ngrams.reshape(-1, n_classes).sum(axis=0)
    return ClassModel(
        lexicon, _smooth_witten_bell(ngrams.reshape([n_classes] * order)), tokens, types
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace ``text`` with the ``score`` (base-10 log probability) and ``perplexity`` of the full text.

    Also adds ``n_tokens``, ``n_known`` (the number of tokens seen in training) and ``unigram_score`` (an add-one
    smoothed unigram baseline). Input columns with these names are overwritten. A null or empty text consists of just
    the end token. Every row is scored, including duplicates and rows with nulls.
    """
    n_texts = model.lexicon.texts
    seen_types = model.lexicon.words + (model.lexicon.texts > 0)
    ngram_log_weights = np.log10(
        model.transitions / np.maximum(model.tokens + model.types, 1)
    )
    unigram_log_weight = -np.log10(model.train_tokens + seen_types + 1)

    def score(
        classes: pa.Array,
        rare_entries: pa.Array,
        n_known: pa.Array,
        log_counts: pa.Array,
    ) -> pa.Array:
        offsets, class_ids = _fill_rare_classes(classes, rare_entries)
        ngram_ids = _ngram_indices(
            offsets, class_ids, len(ngram_log_weights), ngram_log_weights.ndim
        )
        rare_counts = (
            pc.struct_field(rare_entries.flatten(), "n").fill_null(0).to_numpy()
        )
        n_rare_known, rare_log_counts = _aggregate_word_counts(
            rare_counts, sizes_to_offsets(rare_entries.value_lengths().to_numpy())
        )
        total_log_counts = (
            log_counts.to_numpy() + rare_log_counts + np.log10(n_texts + 1)
        )
        scores = [
            np.diff(offsets),
            n_known.to_numpy() + n_rare_known + (n_texts > 0),
            total_log_counts + unigram_log_weight * np.diff(offsets),
            total_log_counts + sum_runs(ngram_log_weights.take(ngram_ids), offsets),
        ]
        return pa.StructArray.from_arrays(scores, fields=list(SCORES_TYPE))

    scores = arrow_udf(score, from_arrow_type(SCORES_TYPE))(
        "classes", "answers", "n_known", "log_counts"
    )
    rows = nest_rows(docs, "text").withColumn(
        "row", col("row").withField("n_tokens", lit(0)).dropFields("text")
    )
    scored = _encode_texts(rows, model.lexicon).withColumn("scores", scores)
    score_cols = {field.name: col("scores")[field.name] for field in SCORES_TYPE}
    return unnest_rows(
        scored,
        **score_cols,
        perplexity=F.pow(10, -score_cols["score"] / score_cols["n_tokens"]),
    )


def _assign_classes(texts: DataFrame, clustering: ClusteringConfig) -> DataFrame:
    counts = (
        map_texts(texts, _count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    core = _collect_top_words(
        settle(counts.where(col("n") >= clustering.min_count), "word-counts"),
        clustering.core_words,
    )
    core_words = core["word"].combine_chunks()
    vocab_size = POOL + 1 + len(core)

    def encode_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        words = split_words(batch["text"], LOWER_NON_SPACE)
        return _ngram_indices(
            *_append_end_tokens(words, _core_word_indices(words, core_words)),
            vocab_size,
            2,
        )

    bigrams = (
        compute_histogram(texts, encode_bigrams, vocab_size**2)
        .reshape(vocab_size, vocab_size)
        .astype(float)
    )
    class_of, class_bigrams = exchange(bigrams, clustering.classes, clustering.sweeps)

    list_neighbours = partial(
        _list_neighbours, core_words=core_words, class_of=class_of.astype(np.uint8)
    )
    reassign_words = partial(
        _move_from_pool, pairs=class_bigrams, min_count=clustering.min_count
    )
    neighbours = map_texts(texts, list_neighbours, "word string, neighbours binary")
    sorted_neighbours = neighbours.repartition("word").sortWithinPartitions("word")
    non_core = sorted_neighbours.mapInArrow(
        reassign_words, "word string, n long, word_class int"
    )
    core = core.append_column("word_class", [class_of[POOL + 1 :].astype(np.int32)])
    return non_core.unionByName(texts.sparkSession.createDataFrame(core))


def _collect_broadcast_words(table: DataFrame) -> pa.Table:
    return _collect_top_words(
        table, get_broadcast_limit(table.sparkSession) // BROADCAST_WORD_BYTES
    )


def _collect_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect the ``max_words`` most frequent short words, ordered by descending count and then by word.

    A histogram sets a minimum count first, so partitions do not each send a full list to the task applying the limit.
    """
    short_words = counts.where(octet_length("word") <= MAX_BROADCAST_WORD_LENGTH)
    count_bucket = floor(4 * log2("n")).alias("level")
    histogram = (
        short_words.groupBy(count_bucket)
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    valid_cutoffs = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= max_words
    ]
    candidates = short_words.where(count_bucket >= int(valid_cutoffs.max(initial=0)))
    return (
        candidates.orderBy(desc("n"), "word")
        .limit(max_words)
        .toArrow()
        .combine_chunks()
    )


def _count_words(batch: pa.RecordBatch) -> pa.Table:
    words = split_words(batch["text"], LOWER_NON_SPACE)
    return pa.table({"word": words.vocabulary, "n": np.bincount(words.ids)})


def _core_word_indices(words: TokenizedTexts, core_words: pa.Array) -> np.ndarray:
    """Return each distinct word's row index in the bigram count matrix. Non-core words map to the pool row."""
    return POOL + 1 + _find_word_indices(words.vocabulary, core_words)


def _list_neighbours(
    batch: pa.RecordBatch, core_words: pa.Array, class_of: np.ndarray
) -> pa.Table:
    """For each non-core word, list the classes before and after each of its occurrences."""
    words = split_words(batch["text"], LOWER_NON_SPACE)
    core_indices = _core_word_indices(words, core_words)
    _, class_ids = _append_end_tokens(words, class_of[core_indices])
    _, word_ids = _append_end_tokens(
        words, np.arange(1, len(core_indices) + 1) * (core_indices == POOL)
    )
    positions = np.flatnonzero(word_ids)
    positions = np.sort((word_ids[positions] << 32) + positions) & 0xFFFFFFFF
    adjacent = positions[:, None] + [-1, 1]
    neighbours = np.where(
        word_ids[adjacent] == word_ids[positions, None], NO_CLASS, class_ids[adjacent]
    )
    non_core_ids = np.flatnonzero(core_indices == POOL)
    packed = binary_array(
        2 * sizes_to_offsets(np.bincount(words.ids)[non_core_ids]), neighbours.tobytes()
    )
    return pa.table({"word": words.vocabulary.take(non_core_ids), "neighbours": packed})


def _move_from_pool(
    batches: Iterator[pa.RecordBatch], pairs: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    for words, profiles in _build_context_profiles(batches, len(pairs)):
        counts = profiles[:, 0].sum(axis=1)
        classes = np.full(len(words), POOL, np.int32)
        before, after = profiles[counts >= min_count].transpose(1, 0, 2)
        classes[counts >= min_count] = best_classes(
            pairs, POOL, before[:, :-1], after[:, :-1], after[:, -1]
        )
        yield pa.record_batch({"word": words, "n": counts, "word_class": classes})


def _build_context_profiles(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Aggregate rows sorted by word into neighbour counts indexed by ``[word, side, class]``.

    An extra final class counts occurrences of a word adjacent to itself. A word may span any number of rows, as only
    its running counts are carried between batches.
    """
    last_word = pa.array([], pa.string())
    last_profile = np.zeros((0, 2, n_classes + 1), np.int64)
    for batch in batches:
        runs = pc.run_end_encode(batch["word"])
        byte_offsets, data = binary_buffers(batch["neighbours"])
        offsets = byte_offsets[np.append(0, runs.run_ends)] // 2
        neighbours = np.frombuffer(data, np.uint8).reshape(-1, 2).clip(max=n_classes)
        for chunk in slices_by_weight(np.ones(len(runs.values), int), WORDS_PER_BATCH):
            words = runs.values[chunk]
            bounds = offsets[chunk.start : chunk.stop + 1]
            sides = 2 * sizes_to_run_ids(np.diff(bounds))[:, None] + [0, 1]
            bins = sides * (n_classes + 1) + neighbours[bounds[0] : bounds[-1]]
            profiles = np.bincount(
                bins.ravel(), minlength=len(words) * 2 * (n_classes + 1)
            ).reshape(len(words), 2, -1)
            if last_word.equals(words[:1]):
                profiles[:1] += last_profile
            else:
                words = pa.concat_arrays([last_word, words])
                profiles = np.concatenate([last_profile, profiles])
            yield words[:-1], profiles[:-1]
            last_word = words[-1:]
            last_profile = profiles[-1:]
    yield last_word, last_profile


def _encode_texts(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``classes``, aggregates for broadcast words and lookup results (``answers``) for others."""
    complete = len(lexicon.held) == lexicon.words
    encode = partial(
        _encode_with_broadcast_lexicon, held=lexicon.held, complete=complete
    )
    encoded = (
        with_batch_column(df, "text", from_arrow_type(ENCODED_TEXT_TYPE), encode)
        .select("*", "text.*")
        .drop("text")
    )
    if complete:
        return encoded.drop("rare").withColumn(
            "answers", array().cast("array<struct<n: long, word_class: int>>")
        )
    return look_up_rare_words(
        encoded, lexicon.table.selectExpr("word", "struct(n, word_class) AS answer")
    )


def _encode_with_broadcast_lexicon(
    texts: pa.Array, held: pa.Table, complete: bool
) -> pa.StructArray:
    """Encode texts with the broadcast lexicon ``held``. If ``complete``, other words are unseen and need no lookup."""
    words = split_words(texts, LOWER_NON_SPACE)
    indices = _find_word_indices(words.vocabulary, held["word"])
    class_of = np.append(held["word_class"].to_numpy(), POOL if complete else NO_CLASS)[
        indices
    ].astype(np.uint8)
    counts = np.append(held["n"].to_numpy(), 0)[indices]
    rare_positions = np.flatnonzero(class_of[words.ids] == NO_CLASS)
    fields = [
        binary_array(*_append_end_tokens(words, class_of)),
        *_aggregate_word_counts(counts[words.ids], words.offsets),
        list_array(
            np.searchsorted(rare_positions, words.offsets),
            words.vocabulary.take(words.ids[rare_positions]),
        ),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(ENCODED_TEXT_TYPE))


def _find_word_indices(
    words: pa.Array, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing. ``words`` must be distinct."""
    indices = np.full(len(words) + 1, -1)
    indices[pc.index_in(vocabulary, words).fill_null(-1).to_numpy()] = np.arange(
        len(vocabulary)
    )
    return indices[:-1]


def _aggregate_word_counts(
    counts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of positive counts and the sum of ``log10(count + 1)`` for each text."""
    return sum_runs((counts > 0).astype(np.int64), offsets), sum_runs(
        np.log10(counts + 1), offsets
    )


def _append_end_tokens(
    words: TokenizedTexts, word_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token offsets and values, given one value per distinct word, with ``END`` appended to each text."""
    return words.offsets + np.arange(len(words.offsets)), np.insert(
        word_values[words.ids], words.offsets[1:], END
    )


def _fill_rare_classes(
    classes: pa.Array, rare_entries: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = binary_buffers(classes)
    class_ids = np.frombuffer(data, np.uint8).copy()
    class_ids[class_ids == NO_CLASS] = (
        pc.struct_field(rare_entries.flatten(), "word_class").fill_null(POOL).to_numpy()
    )
    return offsets, class_ids


def _ngram_indices(
    offsets: np.ndarray, tokens: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Return the flat index of the n-gram ending at each token. Each text is left-padded with ``END``."""
    indices = tokens.astype(np.int32)
    positions = concat_ranges(np.zeros(len(offsets) - 1, int), np.diff(offsets))
    for lag in range(1, order):
        indices += (
            np.where(positions >= lag, np.roll(tokens, lag), END).astype(np.int32)
            * base**lag
        )
    return indices


def _smooth_witten_bell(ngrams: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: contexts with more distinct successors give more weight to the lower-order model."""
    lower_order_probs = (
        _smooth_witten_bell(ngrams.sum(axis=0)) if ngrams.ndim > 1 else 1 / len(ngrams)
    )
    n_successors = np.maximum(np.count_nonzero(ngrams, axis=-1, keepdims=True), 1)
    return (ngrams + n_successors * lower_order_probs) / (
        ngrams.sum(axis=-1, keepdims=True) + n_successors
    )
