"""Group spelling variants using a bit-sliced index of letter positions.

The index maps each (position, letter) to a bitset of words. A query scans its letters and tracks two kinds of
bitsets, processing 64 words per operation: exact prefix matches and prefix matches with one edit. A substitution
keeps positions aligned, while an insertion or deletion shifts them by one.

A single index over the whole vocabulary would take quadratic time. One edit affects only one part of a word, so
words are bucketed by what remains after masking each part, and each query reads only the bits for its bucket.
Oversized buckets are split into tiles. No pair is missed, and pairs are never materialized: a popcount gives the
number of neighbors, and the lowest set bit identifies the most frequent one.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    make_valid_utf8,
    when,
)

from chartverse.llm.arrays import (
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from chartverse.llm.frames import map_sorted_groups, map_texts, settle
from chartverse.llm.words import LOWER_LETTER_OR_NON_ASCII, to_code_points, split_words
from chartverse.operators.frames import broadcast_if_small
from chartverse.operators.keyed import lookup_join

PARTS = 3
LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)

# Limits on the number of letters per index and the number of bitsets processed at once.
LETTERS_PER_BATCH = 200_000
BITSETS_AT_ONCE = 100_000

NEAR_SCHEMA = "word string, n_near long, best string, best_n long"


def count_words(
    docs: DataFrame, letters: str = r"\pL\pM", min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Words are maximal runs of a to z and the additional ``letters`` (the body of an RE2 character class), matched
    over the full ``text``. Only A to Z are lowercased. Null texts have no words, and duplicate rows are all counted.
    """
    count_batch = partial(
        _count_runs, separators=f"[^a-z{letters}]+", min_length=max(min_length, 1)
    )
    counts = map_texts(docs.select("text"), count_batch, "word string, n long")
    return (
        counts.groupBy("word").agg(F.sum("n").alias("n")).filter(col("n") >= min_count)
    )


def group_variants(
    counts: DataFrame, min_ratio: float = 10, tile_size: int = 4096
) -> DataFrame:
    """Map each ``word`` with count ``n`` to its preferred spelling, adding ``form``, ``root``, ``n_near``, ``form_n``.

    Two words are neighbors if their Levenshtein distance in code points is 1, and ``n_near`` is the neighbor count.
    ``form`` is the most frequent neighbor, with ties broken by code-point order, provided its count ``form_n`` is
    at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or the
    word itself if it has no form.

    Counts for duplicate words are summed. Rows with a null word or without a positive count are filtered out, and other
    columns are dropped. ``tile_size`` limits how many words a query searches at once and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle")
    by_word = counts.filter("word IS NOT NULL AND n > 0").groupBy(
        make_valid_utf8("word").alias("word")
    )
    words = settle(by_word.agg(F.sum("n").alias("n")), "vocabulary")

    tiles = _replicate_to_tiles(_assign_buckets(words), tile_size)
    matches = map_sorted_groups(
        tiles, ["length", "part", "tile"], _search_tiles, NEAR_SCHEMA
    )
    neighbor_stats = matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        expr("min(struct(-best_n AS rank, best AS form, best_n AS form_n)) AS best"),
    )
    forms = lookup_join(words, neighbor_stats, ["word"])
    forms = forms.withColumn(
        "best", when(col("best.form_n") >= min_ratio * col("n"), col("best"))
    )
    forms = settle(
        forms.selectExpr(
            "word", "n", "zeroifnull(n_near) AS n_near", "best.form", "best.form_n"
        ),
        "forms",
    )
    return _with_roots(forms, min_ratio).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


class PositionIndex:
    """Bit-sliced index over words encoded as equal-length, zero-padded rows of letter ids.

    Bit ``w % 64`` of ``bitsets[position, letter * blocks + w // 64]`` is set if word ``w`` has that letter there.
    """

    def __init__(self, letters: np.ndarray):
        self._letters = letters.T.copy()
        self._blocks = len(letters) // LANES + 1
        self._bitsets = np.zeros(
            (letters.shape[1], (letters.max() + 1) * self._blocks), np.uint64
        )
        block, lane = np.divmod(np.arange(len(letters)), LANES)
        for bitsets, column in zip(self._bitsets, self._letters):
            np.add.at(
                bitsets,
                column * self._blocks + block,
                np.uint64(1) << lane.astype(np.uint64),
            )

    def bitset(self, mask: np.ndarray) -> np.ndarray:
        """Pack a boolean ``mask`` over the words into one bitset per block."""
        return np.packbits(
            np.pad(mask, (0, self._blocks * LANES - len(mask))), bitorder="little"
        ).view("<u8")

    def one_error(
        self,
        queries: np.ndarray,
        blocks: np.ndarray,
        candidates: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bitsets of each block's ``candidates`` that are one substitution, insertion or deletion from its query.

        The first mismatch must be at a position in ``[start, end)``. Padding counts as a letter.
        """
        exact, (replaced, inserted, deleted) = candidates, np.zeros(
            (3, len(candidates)), np.uint64
        )
        for position, column in enumerate(self._letters[:-1]):
            indices = column[queries] * self._blocks + blocks
            prev_bits, curr_bits, next_bits = (
                self._bitsets[position + shift].take(indices) for shift in (-1, 0, 1)
            )
            mismatched = np.where(
                (start <= position) & (position < end), exact & ~curr_bits, 0
            )
            replaced = replaced & curr_bits | mismatched
            inserted = (inserted | mismatched) & next_bits
            deleted = deleted & prev_bits | mismatched
            exact = exact & curr_bits
        return replaced, inserted, deleted


def _count_runs(batch: pa.RecordBatch, separators: str, min_length: int) -> pa.Table:
    tokens = split_words(batch["text"], LOWER_LETTER_OR_NON_ASCII)
    runs = pc.split_pattern_regex(tokens.vocabulary, separators)
    counts = pa.table(
        {
            "word": runs.flatten(),
            "n": np.bincount(tokens.ids)[runs.value_parent_indices().to_numpy()],
        }
    )
    return counts.filter(pc.greater_equal(pc.utf8_length(counts["word"]), min_length))


def _assign_buckets(words: DataFrame) -> DataFrame:
    """Assign each word to one bucket per part, at its own ``length`` and at ``length - 1`` to match shorter words.

    Hash collisions only merge buckets, which is safe because the index compares whole words.
    """
    entries = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    prefix = f"left(word, int(part * length div {PARTS}))"
    suffix = f"right(word, int(length - (part + 1) * length div {PARTS}))"
    return (
        entries.filter("length >= 0")
        .selectExpr("*", f"explode(sequence(0, {PARTS - 1})) AS part")
        .selectExpr("*", f"xxhash64(length, part, {prefix}, {suffix}) AS bucket")
    )


def _replicate_to_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into blocks and replicate its words into one tile per (query block, member block) pair."""
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("blocks")
    )
    oversized_buckets = settle(block_counts.filter("blocks > 1"), "crowded-buckets")
    sized = lookup_join(
        entries, broadcast_if_small(oversized_buckets, "64"), ["bucket"]
    ).fillna(1, ["blocks"])
    paired = sized.selectExpr(
        "*",
        "pmod(xxhash64(word), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return paired.selectExpr(
        "*", "explode(IF(own = other, array(true), array(true, false))) AS query"
    ).selectExpr(
        "length",
        "part",
        "IF(query, xxhash64(bucket, own, other), xxhash64(bucket, other, own)) AS tile",
        "word",
        "n",
        "query",
        "own = other OR NOT query AS member",
    )


def _search_tiles(tiles: pa.Table, offsets: np.ndarray) -> pa.Table:
    """Find neighbors by indexing tiles of the same ``length`` in bounded batches. Single-word tiles are skipped."""
    sizes = np.diff(offsets)
    tiles = (
        tiles.drop_columns("tile")
        .append_column("tile", [sizes_to_run_ids(sizes)])
        .filter(np.repeat(sizes > 1, sizes))
    )
    tiles = tiles.sort_by(
        [
            ("tile", "ascending"),
            ("member", "descending"),
            ("n", "descending"),
            ("word", "ascending"),
        ]
    )
    offsets = run_offsets(tiles["tile"].to_numpy())
    lengths = tiles["length"].to_numpy()[offsets[:-1]]
    bounds = offsets[
        run_offsets(lengths, offsets[:-1] * (lengths + 2) // LETTERS_PER_BATCH)
    ]

    n_near, best = np.zeros((2, len(tiles)), np.int64)
    for start, end in pairwise(bounds.tolist()):
        n_near[start:end], best[start:end] = _find_near_words(tiles[start:end])
        best[start:end] += start
    hits = np.flatnonzero(n_near)
    columns = [
        tiles["word"].take(hits),
        n_near[hits],
        tiles["word"].take(best[hits]),
        tiles["n"].take(best[hits]),
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _find_near_words(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's neighbor count and first neighbor index within its tile, for tiles of the same ``length``.

    A pair can share several buckets. It is counted only under the shorter word's length and the first mismatch's part.
    """
    length = tiles["length"][0].as_py()
    part = tiles["part"].to_numpy()
    is_member = tiles["member"].to_numpy()
    word_offsets, code_points = to_code_points(tiles["word"].combine_chunks())
    letters = np.zeros((len(tiles), length + 2), np.int64)
    letters[np.arange(length + 2) < np.diff(word_offsets)[:, None]] = np.cumsum(
        np.bincount(code_points) > 0
    )[code_points]
    index = PositionIndex(letters)
    is_short = np.diff(word_offsets) == length
    shorter = index.bitset(is_short)
    longer = index.bitset(~is_short)
    part_start = part * length // PARTS
    part_end = (part + 1) * length // PARTS + (part == PARTS - 1)

    offsets = run_offsets(tiles["tile"].to_numpy())
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    ends = starts + np.repeat(
        np.add.reduceat(is_member, offsets[:-1], dtype=np.int64), np.diff(offsets)
    )
    n_blocks = ((ends - 1) // LANES - starts // LANES + 1) * tiles["query"].to_numpy()

    n_near = np.zeros(len(tiles), np.int64)
    best = np.full(len(tiles), len(tiles))
    for chunk in slices_by_weight(n_blocks, BITSETS_AT_ONCE):
        query = chunk.start + sizes_to_run_ids(n_blocks[chunk])
        block = concat_ranges(starts[chunk] // LANES, n_blocks[chunk])
        candidates = _lane_mask_from(starts[query] - block * LANES) & ~_lane_mask_from(
            ends[query] - block * LANES
        )
        replaced, inserted, deleted = index.one_error(
            query, block, candidates, part_start[query], part_end[query]
        )
        hits = np.where(
            is_short[query],
            replaced & shorter[block] | inserted & longer[block],
            deleted & shorter[block],
        )
        query = query[hits > 0]
        block = block[hits > 0]
        hits = hits[hits > 0]
        np.add.at(n_near, query, np.bitwise_count(hits).astype(np.int64))
        np.minimum.at(best, query, block * LANES + np.bitwise_count(~hits & (hits - 1)))
    return n_near, best


def _lane_mask_from(lanes: np.ndarray) -> np.ndarray:
    return np.where(
        lanes < LANES, ALL_LANES << lanes.clip(0, LANES - 1).astype(np.uint64), 0
    )


def _with_roots(forms: DataFrame, min_ratio: float) -> DataFrame:
    """Add ``root`` by pointer doubling. Each hop multiplies the count by at least ``min_ratio``, bounding the depth."""
    edges = forms.filter("form IS NOT NULL")
    max_ratio = edges.selectExpr("coalesce(max(form_n) / min(n), 1)").first()[0]
    max_depth = math.ceil(math.log(max_ratio, min_ratio))
    roots = edges.selectExpr("word", "form AS root")
    for _ in range(max(max_depth - 1, 0).bit_length()):
        ancestors = lookup_join(roots, roots.toDF("root", "further"), ["root"])
        roots = settle(
            ancestors.selectExpr("word", "coalesce(further, root) AS root"), "roots"
        )
    return lookup_join(forms, roots, ["word"]).withColumn(
        "root", coalesce("root", "word")
    )
