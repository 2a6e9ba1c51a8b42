"""Language identification using word frequencies with character n-gram backoff.

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest known character n-grams. A text's score is the mean over its
words (Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016).

The model keeps every word and n-gram in the training data. The most frequent are broadcast to tasks, and the rest
are looked up with a join as each text needs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    log,
    log2,
    struct,
)

from chartverse.llm.arrays import (
    SortedHashes,
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
)
from chartverse.llm.frames import (
    BATCH_BYTES,
    with_batch_column,
    map_texts,
    settle,
    text_digest,
    unnest_rows,
    nest_rows,
)
from chartverse.llm.rare_words import collect_rare_word_rows
from chartverse.llm.saved_models import SavedModel
from chartverse.llm.words import (
    LOWER_LETTER_OR_NON_ASCII,
    hash_char_ngrams,
    split_words,
    hash_words,
)
from chartverse.operators.keyed import first_per_key, lookup_join, sparse_lookup_join

UNDETERMINED = "und"
PREDICTION_FIELDS = ("lang_pred", "score", "familiar")
PREDICTION_SCHEMA = "lang_pred string, score double, familiar double"

# Features are counted by n-gram length; this sentinel length marks whole words.
WHOLE_WORD = 0

# Minimum n-gram length for a word to count as familiar. Shorter n-grams identify only the script, not the language.
FAMILIAR_NGRAM = 3

MAX_BROADCAST_ENTRIES = 500_000


class FeatureTable:
    """Rows of ``LanguageModel.features``, indexed for vectorized lookups."""

    def __init__(self, keys: pa.Array, entries: pa.ListArray):
        unique_keys, first_indices = np.unique(
            keys.to_numpy().view(np.uint64), return_index=True
        )
        entries = entries.take(first_indices)
        self.keys = SortedHashes(unique_keys)
        self.offsets = sizes_to_offsets(entries.value_lengths().to_numpy())
        self.languages, self.gains = (
            field.to_numpy() for field in entries.flatten().flatten()
        )

    def sums(
        self, group_ids: np.ndarray, hashes: np.ndarray, num_groups: int, num_langs: int
    ) -> np.ndarray:
        """Sum feature gains by group and language. The last column counts each group's matched features."""
        features = self.keys.find(hashes)
        group_ids = group_ids[features >= 0]
        features = features[features >= 0]
        entry_counts = self.offsets[features + 1] - self.offsets[features]
        entries = concat_ranges(self.offsets[features], entry_counts)
        flat_indices = (
            np.repeat(group_ids, entry_counts) * num_langs + self.languages[entries]
        )
        gains = np.bincount(
            flat_indices, self.gains[entries], num_groups * num_langs
        ).reshape(num_groups, num_langs)
        return np.column_stack([gains, np.bincount(group_ids, minlength=num_groups)])


@dataclass(frozen=True)
class BackoffScorer:
    """The part of the model that is broadcast to tasks.

    A text's *totals* are its summed gain in each language, its familiar word count and its total word count.
    """

    languages: list[str]
    longest_ngram: int
    held: FeatureTable

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict languages in a single pass, for a model whose features are all broadcast."""
        offsets, token_ids, words = _tokenize_texts(texts)
        return self._guess(
            _sum_per_text(self._word_totals(words, self.held), token_ids, offsets)
        )

    def begin(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's broadcast-word ``totals``, remaining ``pending`` words and ``rare`` keys to look up."""
        offsets, token_ids, words = _tokenize_texts(texts)
        hashes = hash_words(words)
        sums = self.held.sums(
            np.arange(len(words)), hashes, len(words), len(self.languages)
        )
        totals = _sum_per_text(np.column_stack([sums, sums[:, -1]]), token_ids, offsets)

        missing_ids = np.flatnonzero(sums[:, -1] == 0)
        lookups = [(missing_ids, hashes[missing_ids])]
        for _, word_ids, ngrams in hash_char_ngrams(
            words.take(missing_ids), self.longest_ngram
        ):
            is_missing = self.held.keys.find(ngrams) < 0
            lookups.append((missing_ids[word_ids[is_missing]], ngrams[is_missing]))
        word_ids, keys = map(np.concatenate, zip(*lookups))
        key_counts = np.bincount(word_ids, minlength=len(words))

        positions = np.flatnonzero(key_counts[token_ids])
        pending = token_ids[positions]
        pending_offsets = np.searchsorted(positions, offsets)
        rare_keys = keys[np.argsort(word_ids)][
            concat_ranges(sizes_to_offsets(key_counts)[pending], key_counts[pending])
        ]
        fields = [
            list_array(np.arange(len(texts) + 1) * totals.shape[1], totals.ravel()),
            list_array(pending_offsets, words.take(pending)),
            _distinct_lists(
                sizes_to_offsets(key_counts[pending])[pending_offsets],
                rare_keys.view(np.int64),
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["totals", "pending", "rare"])

    def finish(
        self, totals: pa.ListArray, pending: pa.ListArray, matches: pa.ListArray
    ) -> pa.StructArray:
        """Predict languages from the output of ``begin`` and the rare features matched by the lookup join."""
        fetched = FeatureTable(*matches.flatten().drop_null().flatten())
        words = pending.flatten().dictionary_encode()
        per_word = self._word_totals(words.dictionary, self.held, fetched)
        delta = _sum_per_text(
            per_word,
            words.indices.to_numpy(),
            sizes_to_offsets(pending.value_lengths().to_numpy()),
        )
        return self._guess(totals.flatten().to_numpy().reshape(delta.shape) + delta)

    def _word_totals(self, words: pa.Array, *tables: FeatureTable) -> np.ndarray:
        def compute_mean_gains(
            word_ids: np.ndarray, hashes: np.ndarray, size: int
        ) -> tuple[np.ndarray, np.ndarray]:
            sums = sum(
                table.sums(word_ids, hashes, size, len(self.languages))
                for table in tables
            )
            return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1] > 0

        gains, familiar = compute_mean_gains(
            np.arange(len(words)), hash_words(words), len(words)
        )
        oov_ids = np.flatnonzero(~familiar)
        unresolved = np.ones(len(oov_ids), bool)
        for length, word_ids, hashes in reversed(
            list(hash_char_ngrams(words.take(oov_ids), self.longest_ngram))
        ):
            mask = unresolved[word_ids]
            backoff_gains, found = compute_mean_gains(
                word_ids[mask], hashes[mask], len(oov_ids)
            )
            gains[oov_ids[found]] = backoff_gains[found]
            familiar[oov_ids[found]] = length >= min(FAMILIAR_NGRAM, self.longest_ngram)
            unresolved &= ~found
        return np.column_stack([gains, familiar, np.ones(len(words))])

    def _guess(self, totals: np.ndarray) -> pa.StructArray:
        """Return each text's top language, its softmax probability over mean gains, and the familiar word ratio."""
        best, (score, familiar) = np.full(len(totals), -1), np.zeros((2, len(totals)))
        if self.languages:
            has_words = totals[:, -1] > 0
            means = totals[has_words] / totals[has_words, -1:]
            gains, familiar[has_words] = means[:, :-2], means[:, -2]
            best[has_words] = gains.argmax(axis=1)
            score[has_words] = 1 / np.exp(gains - gains.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        labels = np.array([*self.languages, UNDETERMINED], object)[best]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), score, familiar], PREDICTION_FIELDS
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``features`` maps each word or n-gram hash (``key``) to its per-language ``entries``.

    An entry's gain is its log frequency minus that of a feature unseen in the language. ``all_held`` is true when
    the scorer contains every feature, so no lookup join is needed.
    """

    features: DataFrame
    scorer: BackoffScorer
    all_held: bool

    @property
    def languages(self) -> list[str]:
        return self.scorer.languages

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all features to a new directory. Features are hashed, so no training text is written."""
        params = {
            "languages": self.languages,
            "longest_ngram": self.scorer.longest_ngram,
        }
        SavedModel("language", params, tables={"features": self.features}).write(
            spark, path
        )

    @staticmethod
    def load(
        spark: SparkSession, path: str, max_entries: int = MAX_BROADCAST_ENTRIES
    ) -> LanguageModel:
        """Load a saved model, broadcasting up to ``max_entries`` entries regardless of the limit used before saving."""
        saved = SavedModel.read(spark, path, "language")
        features = saved.tables["features"]
        entries = features.selectExpr("zeroifnull(sum(size(entries)))").first()[0]
        return _build_model(features, entries, max_entries, **saved.values)


def fit_languages(
    docs: DataFrame, longest_ngram: int = 4, max_entries: int = MAX_BROADCAST_ENTRIES
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of every ``text`` with a ``lang`` label, including duplicate rows.

    Up to ``max_entries`` entries, each under 64 bytes, are broadcast. The limit bounds task memory and does not
    affect predictions. If there are no labelled words, the model has no languages.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    word_counts = _sum_counts(
        map_texts(labelled, _count_words, "lang string, word string, n long")
    )
    count_features = partial(_count_features, longest_ngram=longest_ngram)
    counts = word_counts.mapInArrow(
        count_features, "lang string, length int, key long, n long"
    )
    counts = settle(_sum_counts(counts), "feature-counts")

    # One row per language and n-gram length.
    totals = (
        counts.groupBy("lang", "length")
        .agg(F.sum("n").alias("total"), count("*").alias("entries"))
        .toArrow()
    )
    by_size = totals.filter(pc.field("length") == WHOLE_WORD).sort_by(
        [("total", "descending"), ("lang", "ascending")]
    )
    indexed_totals = totals.append_column(
        "language", pc.index_in(totals["lang"], by_size["lang"])
    )
    # Smoothing: treat a feature unseen in a language as ten times rarer than the lowest observable frequency.
    gain = log(
        10 * int(totals["total"].to_numpy().max(initial=1)) * (col("n") / col("total"))
    )
    features = (
        counts.join(
            broadcast(docs.sparkSession.createDataFrame(indexed_totals)),
            ["lang", "length"],
        )
        .groupBy("key")
        .agg(
            F.sum("n").alias("n"),
            collect_list(struct("language", gain.alias("gain"))).alias("entries"),
        )
    )
    entries = int(totals["entries"].to_numpy().sum())
    languages = by_size["lang"].to_pylist()
    return _build_model(
        settle(features, "language-features"),
        entries,
        max_entries,
        languages,
        longest_ngram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

    Text with no letters, including null or empty text, gets ``und`` with score 0, as does all text if the model has
    no languages. Ties (e.g. an unseen script) go to the language with the most training words. The score does not
    grow with text length, so an even mix of two languages stays near 0.5.

    The score is relative to the known languages. A third column, ``familiar``, indicates whether the text is in any
    of them: it is the fraction of words matched either whole or by an n-gram of at least three characters.
    Existing columns with these three names are overwritten. All rows are preserved, including duplicates.
    """
    if model.all_held:
        scored = with_batch_column(
            docs,
            "score",
            PREDICTION_SCHEMA,
            model.scorer.predict,
            max_bytes=_slice_bytes(model),
        )
    else:
        # Reuse the output column names for the join key and prediction to avoid colliding with other input columns.
        predictions = first_per_key(
            _predict_by_lookup(docs, model), ["digest"], ["digest"]
        ).toDF("lang_pred", "score")
        scored = lookup_join(
            docs.drop("score").withColumn("lang_pred", text_digest()),
            predictions,
            ["lang_pred"],
        )
    return scored.withColumns({name: col("score")[name] for name in PREDICTION_FIELDS})


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiar: float = 0.5,
) -> DataFrame:
    """Return the rows with an identified language that meet both ``min_score`` and ``min_familiar``, unchanged.

    With a ``min_score`` of 0, a text may mix known languages in any proportion.
    """

    def meets_thresholds(prediction: Column) -> Column:
        return (
            (prediction.score > 0)
            & (prediction.score >= min_score)
            & (prediction.familiar >= min_familiar)
        )

    if model.all_held:
        return unnest_rows(
            identify_languages(nest_rows(docs, "text"), model).filter(
                meets_thresholds(struct(*PREDICTION_FIELDS))
            )
        )
    rejected = (
        _predict_by_lookup(docs, model)
        .filter(~meets_thresholds(col("guess")))
        .select("digest")
        .distinct()
    )
    nested = nest_rows(docs, text_digest().alias("digest"))
    return unnest_rows(
        sparse_lookup_join(
            nested, settle(rejected, "unidentified"), ["digest"], "96", "left_anti"
        )
    )


def _build_model(
    features: DataFrame,
    entries: int,
    max_entries: int,
    languages: list[str],
    longest_ngram: int,
) -> LanguageModel:
    broadcast_all = entries <= max_entries
    collected = (
        (features if broadcast_all else _select_top_features(features, max_entries))
        .select("key", "entries")
        .toArrow()
    )
    table = FeatureTable(*(column.combine_chunks() for column in collected.columns))
    return LanguageModel(
        features, BackoffScorer(languages, longest_ngram, table), broadcast_all
    )


def _predict_by_lookup(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's text ``digest`` and prediction (``guess``), fetching non-broadcast features with a join."""
    scorer = model.scorer

    def finish(totals: pa.Array, pending: pa.Array, matches: pa.Array) -> pa.Array:
        return scorer.finish(totals, pending, matches)

    schema = "totals array<double>, pending array<string>, rare array<long>"
    partial_scores = with_batch_column(
        docs, "begun", schema, scorer.begin, max_bytes=_slice_bytes(model)
    )
    features = model.features.selectExpr("key AS word", "entries")
    joined = collect_rare_word_rows(
        partial_scores.select(text_digest().alias("digest"), "begun.*"), features
    )
    return joined.select(
        "digest",
        arrow_udf(finish, PREDICTION_SCHEMA)("totals", "pending", "answers").alias(
            "guess"
        ),
    )


def _slice_bytes(model: LanguageModel) -> int:
    """Return the batch byte limit, reduced for many languages as scoring stores a value per unique word and language."""
    return BATCH_BYTES * 32 // max(32, len(model.languages))


def _select_top_features(features: DataFrame, max_entries: int) -> DataFrame:
    bucket = floor(4 * log2("n")).alias("level")
    histogram = features.groupBy(bucket).agg(F.sum(F.size("entries")).alias("entries"))
    histogram = histogram.toArrow().sort_by([("level", "descending")])
    excluded_buckets = histogram["level"].to_numpy()[
        np.cumsum(histogram["entries"].to_numpy()) > max_entries
    ]
    return features.filter(bucket > int(excluded_buckets.max(initial=-1)))


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return ``(offsets, token_ids, words)``, where text ``t`` is ``words[token_ids[offsets[t]:offsets[t + 1]]]``."""
    tokens = split_words(texts, LOWER_LETTER_OR_NON_ASCII)
    word_offsets, words = _split_letter_runs(tokens.vocabulary)
    sizes = np.diff(word_offsets)[tokens.ids]
    return (
        sizes_to_offsets(sizes)[tokens.offsets],
        concat_ranges(word_offsets[tokens.ids], sizes),
        words,
    )


def _sum_per_text(
    per_word: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            sum_runs(column[token_ids], offsets)
            for column in per_word.T.astype(float, order="C")
        ]
    )


def _distinct_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    encoded = pa.array(values).dictionary_encode()
    pairs = np.sort(
        (sizes_to_run_ids(np.diff(offsets)) << 32) + encoded.indices.to_numpy()
    )
    list_ids, value_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
    return list_array(
        np.searchsorted(list_ids, np.arange(len(offsets))),
        encoded.dictionary.take(value_ids),
    )


def _split_letter_runs(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split tokens on non-letters, including non-ASCII ones, and return per-token offsets and lowercased words."""
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(runs.flatten(), r"\pL")
    token_ids = runs.value_parent_indices().filter(has_letter).to_numpy()
    return sizes_to_offsets(
        np.bincount(token_ids, minlength=len(tokens))
    ), runs.flatten().filter(has_letter)


def _count_words(batch: pa.RecordBatch) -> pa.Table:
    tables = []
    for language in pc.unique(batch["lang"]):
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        tokens = split_words(texts, LOWER_LETTER_OR_NON_ASCII)
        offsets, words = _split_letter_runs(tokens.vocabulary)
        counts = np.bincount(tokens.ids)[sizes_to_run_ids(np.diff(offsets))]
        tables.append(
            pa.table(
                {"lang": pa.repeat(language, len(words)), "word": words, "n": counts}
            )
        )
    return pa.concat_tables(tables)


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        counts = batch["n"].to_numpy()
        whole_words = (WHOLE_WORD, np.arange(len(batch)), hash_words(batch["word"]))
        for length, word_ids, hashes in (
            whole_words,
            *hash_char_ngrams(batch["word"], longest_ngram),
        ):
            columns = {
                "lang": languages.indices.take(word_ids),
                "key": hashes.view(np.int64),
                "n": counts[word_ids],
            }
            sums = (
                pa.table(columns)
                .group_by(["lang", "key"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            output_columns = {
                "lang": languages.dictionary.take(sums["lang"]),
                "length": np.full(len(sums), length, np.int32),
                "key": sums["key"],
                "n": sums["n_sum"],
            }
            yield from pa.table(output_columns).to_batches()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))
