"""Near-duplicate detection with SimHash, using a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Pairs that share enough posting lists become candidates and
are then verified by exact Hamming distance.

A single global index would count a fixed fraction of all pairs, so it is sharded by anchor bytes. The anchors are
chosen so that every pair that can pass the count filter shares at least one shard. Oversized shards are split
into tiles (pairs of blocks). Neither step loses a match, and candidate pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from chartverse.llm.arrays import sizes_to_run_ids, concat_ranges, slices_by_weight
from chartverse.llm.frames import with_batch_column, settle, unnest_rows, nest_rows
from chartverse.llm.groups import min_per_component
from chartverse.operators.components import merge_labels
from chartverse.operators.keyed import (
    first_per_key,
    lookup_join,
    split_by_approx_membership,
)

BYTES = 8
SEED = 42
BIT_COUNTS_PER_BATCH = 2_000_000


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of ``text``, as a long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the XXH64 of
    more than half of the shingles, including duplicates. A text shorter than ``shingle_words`` is treated as a
    single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = (
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(values), "<i8"))

    return with_batch_column(docs, "fingerprint", "long", fingerprint_batch)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in
    the connected component. Texts with no words are clustered like any others. Rows with a null id contribute
    edges but never supply the component id. ``block_size`` limits the work per comparison task and does not affect
    the result. All other input columns are dropped regardless of name, and empty input returns no rows.
    """
    fingerprints = with_fingerprints(docs, shingle_words).select(
        "doc_id", "fingerprint"
    )
    fingerprints = settle(fingerprints, "fingerprints")
    groups = _min_per_group(fingerprints, "doc_id", max_distance, block_size)
    return lookup_join(
        fingerprints, groups.withColumnRenamed("least", "component_id"), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 1024,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id, nulls last.

    Only texts that may have a duplicate row to drop are shuffled.
    """
    fields = {
        "unnamed": isnull("doc_id"),
        "name": zeroifnull("doc_id"),
        "version": xxhash64("text"),
    }
    keys = list(fields)
    key_cols = [value.alias(name) for name, value in fields.items()]
    fingerprints = with_fingerprints(docs, shingle_words).select(
        struct(*key_cols).alias("identity"), "fingerprint"
    )
    fingerprints = settle(fingerprints, "fingerprints")
    groups = _min_per_group(fingerprints, "identity", max_distance, block_size)
    key_counts = lookup_join(
        fingerprints.groupBy("identity", "fingerprint").count(), groups, ["fingerprint"]
    )
    duplicates = key_counts.selectExpr(
        "identity.*", "identity != least AS beaten", "count > 1 AS repeated"
    )
    duplicates = settle(duplicates.filter("beaten OR repeated"), "surplus-rows")

    candidates, passthrough = split_by_approx_membership(
        nest_rows(docs, *key_cols), duplicates.select("version"), "version"
    )
    # Exact deduplication and the near-duplicate anti join use the same keys, so they share one shuffle.
    deduplicated = first_per_key(candidates, keys, ["version"]).join(
        duplicates.filter("beaten"), keys, "left_anti"
    )
    return unnest_rows(passthrough.unionByName(deduplicated))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``(node, root)`` edges that preserve the components of the distinct fingerprints' similarity graph."""
    masks = array(*(lit(mask).cast("long") for mask in anchor_masks(max_distance)))
    shard_keys = ["mask", "anchor"]
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    entries = entries.withColumn("anchor", expr("fingerprint & mask"))
    shard_sizes = entries.groupBy(*shard_keys).count().filter("count > 1")
    shard_sizes = shard_sizes.select(
        *shard_keys, ceil(col("count") / block_size).alias("blocks")
    )
    tiles = (
        lookup_join(entries, shard_sizes, shard_keys, "inner")
        .withColumn("block", expr("pmod(xxhash64(fingerprint), blocks)"))
        .withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
        .filter("block != partner OR blocks = 1")
        .groupBy(*shard_keys, least("block", "partner"), greatest("block", "partner"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    build_edges = partial(_link_tiles, max_distance=max_distance)
    return tiles.select("mask", "members").mapInArrow(
        build_edges, "node long, root long"
    )


def anchor_masks(max_distance: int) -> list[int]:
    """Return byte masks such that any two fingerprints within ``max_distance`` bits match under at least one.

    Out of ``max_distance + n_matching`` disjoint byte groups, at least ``n_matching`` contain no differing bit.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError(
            f"shared bytes are guaranteed only for distances from 0 to {BYTES - 1}"
        )
    width, n_matching = (2, 2) if max_distance <= 2 else (1, BYTES - 1 - max_distance)
    groups = [
        (256**width - 1) << (8 * width * i) for i in range(max_distance + n_matching)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(groups, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 8 * BYTES)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _min_per_group(
    fingerprints: DataFrame, column: str, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum of ``column`` over its connected component, as ``least``."""
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(F.min(column).alias("least")),
        "distinct-fingerprints",
    )
    return min_per_component(
        distinct, "fingerprint", link_fingerprints(distinct, max_distance, block_size)
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        tile_ids = sizes_to_run_ids(batch["members"].value_lengths().to_numpy())
        node_ids = labels = np.arange(len(members))
        for left, right in _count_filter(
            members, tile_ids, batch["mask"].to_numpy()[tile_ids], BYTES - max_distance
        ):
            is_match = (
                np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                <= max_distance
            )
            labels = merge_labels(labels, left[is_match], right[is_match])
        yield pa.record_batch(
            {
                "node": members[labels != node_ids],
                "root": members[labels[labels != node_ids]],
            }
        )


def _count_filter(
    members: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within each tile that match in at least ``min_shared`` byte positions, including anchors."""
    rows, positions = np.nonzero(masks.view(np.uint8).reshape(-1, BYTES) == 0)
    n_indexed_bytes = len(rows) // len(members)
    terms = (tile_ids[rows] * BYTES + positions) * 256 + members.view(np.uint8)[
        rows * BYTES + positions
    ]
    order = np.argsort(terms, kind="stable")
    postings, ranks = rows[order], np.argsort(order)
    n_pairs = np.searchsorted(terms[order], terms, side="right") - ranks - 1
    for chunk in slices_by_weight(
        n_pairs.reshape(-1, n_indexed_bytes).sum(axis=1), BIT_COUNTS_PER_BATCH
    ):
        span = slice(chunk.start * n_indexed_bytes, chunk.stop * n_indexed_bytes)
        pairs = (
            np.repeat(rows[span], n_pairs[span]) * len(members)
            + postings[concat_ranges(ranks[span] + 1, n_pairs[span])]
        )
        pairs, match_counts = np.unique(pairs, return_counts=True)
        yield np.divmod(
            pairs[match_counts + BYTES - n_indexed_bytes >= min_shared], len(members)
        )
