"""A positional inverted index stored as Parquet, with bulk phrase search.

A segment holds a few megabytes of complete documents and assigns consecutive positions to their words. Indexing
therefore needs no shuffle, and no posting list grows with the corpus, even for stop words like "the". Each row holds
one ``term`` of one ``segment``, with its ``frequency`` and delta-encoded positions (``gaps``). The row with a null term
is the segment's document directory: it holds the ``doc_ids`` and stores their word counts in ``gaps``. Every file is
sorted by ``bucket``, a hash of the term.

A search scans the index three times, regardless of the number of phrases. It computes term frequencies, intersects
the posting lists of each phrase's two rarest terms, and fetches the remaining lists only from segments where that
pair matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, xxhash64

from chartverse.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from chartverse.llm.frames import limit_batch_bytes, map_texts, settle
from chartverse.llm.words import (
    LOWER_ALPHANUMERIC_OR_NON_ASCII,
    TokenizedTexts,
    split_words,
)
from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import approx_semi_join, lookup_join

INDEX_SCHEMA = (
    "segment binary, term string, frequency int, gaps array<int>, doc_ids array<long>"
)
MATCHES_SCHEMA = (
    "segment binary, place long, phrase string, start long, end long, exact boolean"
)
CANDIDATES_PER_BATCH = 500_000

BUCKETS = 1 << 20
DIRECTORY_BUCKET = -1

# A search over more buckets than this reads nearly every Parquet page, so no bucket filter is pushed down.
MAX_NAMED_BUCKETS = 128

# Sentinels in a phrase matrix: NO_TERM pads short rows, and ANY_TERM is a single-word wildcard.
NO_TERM, ANY_TERM = -1, -2


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z."""
    return split_words(texts, LOWER_ALPHANUMERIC_OR_NON_ASCII)


class PositionalIndex:
    """A positional inverted index stored at ``path`` and reusable across searches."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = spark.read.schema(f"{INDEX_SCHEMA}, bucket int").parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word of every row. ``path`` must not exist yet."""
        rows = map_texts(
            docs.select(col("doc_id").cast("long"), "text"),
            _index_segment,
            INDEX_SCHEMA,
        )
        _with_bucket(rows).sortWithinPartitions("bucket").write.parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each document's ``segment``, index within the segment (``place``), ``doc_id`` and ``n_words``."""
        directories = self.rows.filter(col("bucket") == DIRECTORY_BUCKET)
        exploded = directories.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, gaps)) AS (place, row)"
        )
        return exploded.selectExpr(
            "segment", "place", "row.doc_ids AS doc_id", "bigint(row.gaps) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each ``phrase``, given as terms joined by single spaces. ``phrases`` is evaluated multiple times.

        Each match has the document's ``segment`` and ``place``, the ``phrase``, its ``start`` and ``end`` word offsets
        in the document, and an ``exact`` flag. Inexact matches contain up to ``slop`` intervening words. Overlapping
        matches of the same phrase may be merged.
        """
        query_terms = phrases.selectExpr(
            "phrase", "posexplode(split(phrase, ' ')) AS (place, term)"
        )
        rows = self._in_buckets_of(query_terms)
        query_postings = approx_semi_join(rows, query_terms.select("term"), "term")
        frequencies = query_postings.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        probes = settle(
            _select_rarest_pairs(lookup_join(query_terms, frequencies, ["term"])),
            "probes",
        )

        rare_terms = probes.selectExpr("explode(split(probe, ' +')) AS term")
        rare_postings = settle(
            approx_semi_join(rows.dropna(subset="term"), rare_terms, "term"),
            "rare-lists",
        )
        probe_queries = rare_postings.join(
            probes.select("probe", "term").distinct(), "term"
        )
        hits = _match_phrases(
            probe_queries.selectExpr("segment", "probe AS phrase"), rare_postings, slop
        )
        candidates = lookup_join(
            hits.selectExpr("segment", "phrase AS probe").distinct(),
            probes,
            ["probe"],
            "inner",
        )
        candidates = settle(candidates.select("segment", "phrase"), "candidates")

        lookups = candidates.selectExpr(
            "segment", "explode(array_append(split(phrase, ' '), string(NULL))) AS term"
        )
        join_key = xxhash64("segment", "term").alias("list")
        return _match_phrases(
            candidates,
            approx_semi_join(
                rows.select("*", join_key), lookups.select(join_key), "list"
            ),
            slop,
        )

    def _in_buckets_of(self, query_terms: DataFrame) -> DataFrame:
        """For small queries, filter by bucket so Parquet page statistics can skip most unrelated posting lists."""
        buckets = (
            _with_bucket(query_terms)
            .select("bucket")
            .distinct()
            .limit(MAX_NAMED_BUCKETS + 1)
            .toArrow()["bucket"]
        )
        if len(buckets) > MAX_NAMED_BUCKETS:
            return self.rows
        # Use OR predicates because only the min and max of a long IN list would be pushed down.
        return self.rows.filter(
            " OR ".join(
                f"bucket = {bucket}"
                for bucket in [DIRECTORY_BUCKET, *buckets.to_pylist()]
            )
        )


class Segment:
    """A searchable subset of one segment's rows. Without a directory row, the segment is treated as one document."""

    def __init__(self, rows: pa.Table):
        directory = rows.filter(rows["term"].is_null())
        postings = rows.filter(rows["term"].is_valid())
        self.doc_offsets = sizes_to_offsets(
            pc.list_flatten(directory["gaps"]).to_numpy()
        )

        self._terms = postings["term"].combine_chunks()
        # Append an empty posting list shared by all missing terms.
        self._frequency = np.append(
            pc.list_value_length(postings["gaps"]).to_numpy(), 0
        ).astype(np.int64)
        self._offsets = sizes_to_offsets(self._frequency)
        prefix_sums = sizes_to_offsets(pc.list_flatten(postings["gaps"]).to_numpy())
        self._positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self._offsets[:-1]], self._frequency
        )
        # Pack all posting lists into one sorted array, ending with a sentinel greater than every term's keys.
        self._keys = np.append(
            (sizes_to_run_ids(self._frequency) << 32) + self._positions,
            len(self._frequency) << 32,
        )

    def numbered(self, phrases: pa.Array) -> np.ndarray:
        """Encode each phrase as a row of term ids. An empty term between two spaces is a single-word wildcard."""
        term_lists = pc.split_pattern(phrases, " ")
        terms = term_lists.flatten()
        lengths = term_lists.value_lengths().to_numpy()
        ids = pc.if_else(
            pc.equal(terms, ""),
            ANY_TERM,
            pc.index_in(terms, self._terms).fill_null(len(self._terms)),
        )
        matrix = np.full((len(phrases), lengths.max()), NO_TERM)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = ids.to_numpy()
        return matrix

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_offsets, positions, side="right") - 1

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as arrays of phrase index, start and end.

        A match is the shortest span from a given start that contains a phrase's terms in order, within one document
        and with at most ``slop`` intervening words. Candidate starts come from the rarest term. They are intersected
        with the other posting lists in ascending frequency order, each shifted by its term's offset in the phrase.
        """
        frequencies = np.where(
            phrases < 0,
            np.iinfo(np.int64).max,
            self._frequency.take(phrases, mode="clip"),
        )
        min_frequencies = frequencies.min(axis=1)
        matchable = np.flatnonzero(min_frequencies)
        for chunk in slices_by_weight(
            min_frequencies[matchable] * (slop + 1), CANDIDATES_PER_BATCH
        ):
            terms = phrases[matchable[chunk]]
            frequency_order = np.argsort(frequencies[matchable[chunk]], axis=1).T
            phrase_idx, start = self._propose(terms, frequency_order[0], slop)
            for term_offsets in frequency_order[1:]:
                offset = term_offsets[phrase_idx]
                term = terms[phrase_idx, offset]
                within_slop = (term < 0) | (
                    self._next(term, start + offset)
                    <= start + offset + slop * (offset > 0)
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            phrase_idx, start, end = self._complete(terms, phrase_idx, start, slop)
            yield matchable[chunk][phrase_idx], start, end

    def _propose(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate starts from each phrase's anchor term at the given offset, allowing for ``slop``."""
        anchors = terms[np.arange(len(terms)), offsets]
        phrase_idx = sizes_to_run_ids(self._frequency[anchors])
        max_starts = (
            self._positions[
                concat_ranges(self._offsets[anchors], self._frequency[anchors])
            ]
            - offsets[phrase_idx]
        )
        starts = max_starts - np.arange(slop + 1)[:, None] * (offsets[phrase_idx] > 0)
        return np.divmod(np.unique(((phrase_idx << 32) + starts)[starts >= 0]), 1 << 32)

    def _complete(
        self, terms: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidates term by term, keeping those that stay within ``slop`` and within one document."""
        end = start
        for offset, column in enumerate(terms.T):
            term = column[phrase_idx]
            end = np.where(term < 0, end, self._next(term, end)) + (term != NO_TERM)
            within_slop = end <= start + offset + 1 + slop
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        same_doc = self.document_at(start) == self.document_at(end - 1)
        return phrase_idx[same_doc], start[same_doc], end[same_doc]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        base = terms.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions)] - base


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "bucket",
        expr(f"IF(term IS NULL, {DIRECTORY_BUCKET}, pmod(hash(term), {BUCKETS}))"),
    )


def _select_rarest_pairs(query_terms: DataFrame) -> DataFrame:
    """Return each phrase's rarest ``term`` and a ``probe`` of its two rarest terms at their original distance.

    Phrases with a term missing from the index are dropped. Overlapping phrases usually share the same probe.
    """
    rarest_pair = expr(
        "slice(sort_array(collect_set(struct(frequency, term, place))), 1, 2) AS rarest"
    )
    ranked = (
        query_terms.groupBy("phrase")
        .agg(rarest_pair)
        .selectExpr("phrase", "rarest[0] AS a", "get(rarest, 1) AS b")
    )
    probe = """CASE
        WHEN b IS NULL THEN a.term
        WHEN a.place < b.place THEN a.term || space(b.place - a.place) || b.term
        ELSE b.term || space(a.place - b.place) || a.term
    END"""
    return ranked.filter("a.frequency IS NOT NULL").selectExpr(
        "phrase", "a.term", f"{probe} AS probe"
    )


def _match_phrases(queries: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Match phrases per segment. A task loads the segment's bounded posting lists and streams any number of queries."""
    rows = limit_batch_bytes(
        union_by_name([postings.select("segment", "term", "gaps"), queries])
    )
    sorted_rows = rows.repartition("segment").sortWithinPartitions(
        "segment", isnotnull("phrase")
    )

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, segment_batches in groupby(
            _split_batches_by_segment(batches), lambda batch: batch["segment"][0]
        ):
            posting_batches, segment = [], None
            for batch in segment_batches:
                if batch["phrase"].null_count:
                    posting_batches.append(batch)
                else:
                    segment = segment or Segment(pa.Table.from_batches(posting_batches))
                    yield from _search_segment(segment, batch, slop)

    return sorted_rows.mapInArrow(search_segments, MATCHES_SCHEMA)


def _split_batches_by_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at segment boundaries, and between a segment's posting lists and its phrases."""
    for batch in batches:
        keys = batch["segment"].dictionary_encode().indices, batch["phrase"].is_null()
        yield from (
            batch[start:end]
            for start, end in pairwise(run_offsets(*map(np.asarray, keys)).tolist())
        )


def _search_segment(
    segment: Segment, queries: pa.RecordBatch, slop: int
) -> Iterator[pa.RecordBatch]:
    phrases = segment.numbered(queries["phrase"])
    lengths = (phrases != NO_TERM).sum(axis=1)
    for phrase_idx, start, end in segment.search(phrases, slop):
        start, end, phrase_idx, exact = _merge_spans(
            np.stack([start, end, phrase_idx, end - start == lengths[phrase_idx]])
        )
        doc_idx = segment.document_at(start)
        yield pa.record_batch(
            {
                "segment": queries["segment"].take(phrase_idx),
                "place": doc_idx,
                "phrase": queries["phrase"].take(phrase_idx),
                "start": start - segment.doc_offsets[doc_idx],
                "end": end - segment.doc_offsets[doc_idx],
                "exact": exact.astype(bool),
            }
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans with the same phrase and exactness. Each column is ``(start, end, phrase_idx, exact)``."""
    start, end, phrase_idx, exact = spans[:, np.lexsort(spans[[0, 2, 3]])]
    # Offset each group past the previous one so a single running maximum works for all groups.
    group_offset = sizes_to_run_ids(np.diff(run_offsets(phrase_idx, exact))) << 32
    max_end = np.maximum.accumulate(group_offset + end)
    first_idx = np.flatnonzero(group_offset + start >= np.append(0, max_end)[:-1])
    return np.stack(
        [
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
            phrase_idx[first_idx],
            exact[first_idx],
        ]
    )


def _index_segment(batch: pa.RecordBatch) -> pa.Table:
    words = split_terms(batch["text"])
    frequency = np.bincount(words.ids)
    posting_starts = sizes_to_offsets(frequency)[:-1]
    positions = np.sort(
        (words.ids.astype(np.int64) << 32) + np.arange(len(words.ids))
    ).astype(np.int32)
    gaps = np.diff(positions, prepend=0)
    gaps[posting_starts] = positions[posting_starts]
    sizes = np.concatenate([[len(batch)], frequency])
    return pa.table(
        {
            # A single task attempt writes the whole segment, so its id only needs to be unique, not deterministic.
            "segment": pa.repeat(uuid4().bytes, len(sizes)),
            "term": pa.concat_arrays([pa.nulls(1, pa.string()), words.vocabulary]),
            "frequency": sizes.astype(np.int32),
            "gaps": list_array(
                sizes_to_offsets(sizes),
                np.concatenate([words.counts, gaps]).astype(np.int32),
            ),
            "doc_ids": list_array(
                np.append(0, np.full(len(sizes), len(batch))), batch["doc_id"]
            ),
        }
    )
