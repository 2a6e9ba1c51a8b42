"""Find candidate duplicate spans between each document and earlier documents.

Each sliding window of words is hashed and matched to an earlier document with the same hash. A match is only a
candidate, which the caller must verify by comparing the words. Windows are packed many to a row, which roughly halves
the shuffle size compared with one row per window.

The number of hash buckets grows with the corpus, but the batch size does not. To keep packed rows large, the fan-out
per batch is capped. With more buckets than that, windows reach their buckets in two or more shuffle hops.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chartverse.llm.arrays import (
    binary_array,
    binary_buffers,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
)
from chartverse.llm.frames import partition_groups, map_groups, map_texts
from chartverse.llm.words import HASH_MULTIPLIER, NON_SPACE, split_words, hash_words

# Bytes of input text per bucket. A bucket's windows must fit in one task's memory.
BUCKET_BYTES = 4 << 20
BUCKETS_PER_TASK = 4

# Maximum number of packed rows a batch or bucket is split into. One hop covers 32 GiB of text, and two cover 256 TiB.
MAX_FAN_OUT = 8192

# Maximum number of windows in a span, regardless of document length.
WINDOWS_PER_SPAN = 512

WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])
PACKED_SCHEMA = "bucket long, windows binary"


class BucketRouter(NamedTuple):
    """Multi-hop hash partitioner whose bucket ids have ``hops`` digits in base ``fan_out``.

    A batch starts at an arbitrary bucket id, and each hop replaces one digit with the corresponding digit of the
    window's hash. This keeps bucket sizes roughly balanced after every hop.
    """

    fan_out: int
    hops: int

    @classmethod
    def at_least(cls, buckets: int) -> BucketRouter:
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= buckets)
        return cls(min(math.ceil(buckets ** (1 / hops)), MAX_FAN_OUT), hops)

    @property
    def size(self) -> int:
        return self.fan_out**self.hops

    def deal(self, windows: np.ndarray, origin: int, hop: int) -> pa.Table:
        """Partition the windows of bucket ``origin`` for this hop, returning one packed row per target bucket."""
        stride = self.fan_out**hop
        digits = (
            ((windows["hash"] >> 32) * self.size >> 32) // stride % self.fan_out
        ).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        offsets = run_offsets(digits[order])
        targets = (
            origin
            + (
                digits[order[offsets[:-1]]].astype(np.int64)
                - origin // stride % self.fan_out
            )
            * stride
        )
        return pa.table(
            {"bucket": targets, "windows": _pack(windows.take(order), offsets)}
        )


def find_candidate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Pair word spans (``doc_id``, ``start``, ``end``) with candidates (``source``, ``source_start``, ``source_end``).

    Every window that occurs in an earlier document is covered by a pair whose source span also contains it, barring
    a 64-bit hash collision. Long source documents are split into chunks, indexed by ``source_part``.
    """
    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    buckets = BucketRouter.at_least(
        text_bytes // BUCKET_BYTES
        + 4 * docs.sparkSession.sparkContext.defaultParallelism
    )

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        return partition_groups(rows, ["bucket"], buckets.size, BUCKETS_PER_TASK)

    # Salts depend on which rows share a batch, so a retried task must see its rows in the same order.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    packed = map_texts(
        sorted_docs,
        partial(_partition_batch, window=window, buckets=buckets),
        PACKED_SCHEMA,
    )
    for hop in range(1, buckets.hops):
        packed = map_groups(
            group_by_bucket(packed),
            _repartition_bucket,
            PACKED_SCHEMA,
            buckets=buckets,
            hop=hop,
        )
    matches = map_groups(
        group_by_bucket(packed),
        _match_bucket,
        "doc_id long, start int, source long, source_start int",
    )
    chunk_exprs = {
        "part": f"start div {WINDOWS_PER_SPAN}",
        "source_part": f"source_start div {WINDOWS_PER_SPAN}",
    }
    return (
        matches.groupBy(
            "doc_id",
            "source",
            *(F.expr(expr).alias(name) for name, expr in chunk_exprs.items()),
        )
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + window).alias("end"),
            F.min("source_start").alias("source_start"),
            (F.max("source_start") + window).alias("source_end"),
        )
        .drop("part")
    )


def _partition_batch(
    batch: pa.RecordBatch, window: int, buckets: BucketRouter
) -> pa.Table:
    origin = (
        int((batch["doc_id"].to_numpy().view(np.uint64) * HASH_MULTIPLIER).sum() >> 32)
        % buckets.size
    )
    return buckets.deal(_salt_duplicates(_hash_windows(batch, window)), origin, hop=0)


def _repartition_bucket(rows: pa.Table, buckets: BucketRouter, hop: int) -> pa.Table:
    return buckets.deal(
        _salt_duplicates(_unpack(rows["windows"])), rows["bucket"][0].as_py(), hop
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> np.ndarray:
    words = split_words(batch["text"], NON_SPACE)
    word_hashes = np.append(
        hash_words(words.vocabulary)[words.ids], np.zeros(window, np.uint64)
    )
    hashes = np.zeros(len(words.ids), np.uint64)
    for offset in range(window):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    window_counts = np.maximum(words.counts - window + 1, 0)
    doc_indices = sizes_to_run_ids(window_counts)
    positions = concat_ranges(words.offsets[:-1], window_counts)
    windows = np.empty(len(positions), WINDOW_DTYPE)
    windows["hash"] = hashes[positions]
    windows["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
    windows["start"] = positions - words.offsets[doc_indices]
    return windows


def _salt_duplicates(windows: np.ndarray) -> np.ndarray:
    """Salt the hashes of a batch's duplicate windows, and append a salted copy of each first occurrence.

    Any earlier occurrence is a valid source. For a very common passage, only one document per batch goes to the
    unsalted buckets, and the rest are spread across all buckets to avoid skew.
    """
    duplicate_indices, source_indices = _find_earlier_occurrences(windows)
    source_copies = windows[np.unique(source_indices)]
    source_copies["hash"] = _salted_hashes(source_copies)
    windows["hash"][duplicate_indices] = _salted_hashes(windows[source_indices])
    return np.concatenate([windows, source_copies])


def _salted_hashes(windows: np.ndarray) -> np.ndarray:
    return (windows["hash"] ^ windows["doc_id"].view(np.uint64)) * HASH_MULTIPLIER


def _match_bucket(rows: pa.Table) -> pa.Table:
    windows = _unpack(rows["windows"])
    duplicates, sources = (
        windows[indices] for indices in _find_earlier_occurrences(windows)
    )
    columns = [
        duplicates["doc_id"],
        duplicates["start"],
        sources["doc_id"],
        sources["start"],
    ]
    return pa.table(
        [column.copy() for column in columns],
        ["doc_id", "start", "source", "source_start"],
    )


def _find_earlier_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows whose hash occurs in an earlier document, and of their matches in the earliest."""
    order = _find_duplicate_candidates(windows["hash"])
    order = order[np.argsort(windows["hash"][order])]
    run_sizes = np.diff(run_offsets(windows["hash"][order]))
    run_starts = np.cumsum(run_sizes) - run_sizes
    doc_ids = windows["doc_id"][order]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_starts), run_sizes
    )
    source_indices = np.minimum.reduceat(
        np.where(is_duplicate, len(windows), order), run_starts
    )
    return order[is_duplicate], np.repeat(source_indices, run_sizes)[is_duplicate]


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return indices of all duplicate hashes, plus a few false positives. Uses sort, as argsort is much slower."""
    index_bits = len(hashes).bit_length()
    keys = np.sort((hashes << index_bits) + np.arange(len(hashes), dtype=np.uint64))
    adjacent_equal = np.zeros(len(keys) + 1, bool)
    adjacent_equal[1:-1] = np.diff(keys >> index_bits) == 0
    return (keys[adjacent_equal[1:] | adjacent_equal[:-1]] % (1 << index_bits)).astype(
        np.int64
    )


def _pack(windows: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run of windows into one binary value, split into byte planes so that unused bytes compress well."""
    planes = windows.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize).T.copy()
    return pc.binary_join_element_wise(
        *(binary_array(offsets, plane) for plane in planes), b""
    )


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    offsets, data = binary_buffers(packed.combine_chunks())
    segments = binary_array(
        sizes_to_offsets(
            np.repeat(np.diff(offsets) // WINDOW_DTYPE.itemsize, WINDOW_DTYPE.itemsize)
        ),
        data,
    )
    _, planes = binary_buffers(
        segments.take(
            np.arange(len(segments)).reshape(-1, WINDOW_DTYPE.itemsize).T.ravel()
        )
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(WINDOW_DTYPE.itemsize, -1)
        .T.flatten()
        .view(WINDOW_DTYPE)
    )
