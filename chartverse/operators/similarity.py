"""Join two lists of names on the Jaccard similarity of their character trigrams.

MinHash LSH generates candidate pairs, which are verified by exact similarity, so no pair below the threshold
is returned. Names with a long common substring, such as one prolific artist, can skew a band's bucket. Such a
bucket is split by each name's rarest trigrams, which loses no qualifying pair (prefix filtering; Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

The number of pairs in a bucket grows quadratically, so they are pruned within the bucket join: a bitmap of
each name's trigrams bounds their overlap, and only pairs that can still qualify are shuffled (Sandes et
al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2020).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    explode,
    expr,
    least,
    size,
    transform,
    xxhash64,
)

from chartverse.operators.frames import (
    broadcast_if_small,
    with_expensive_column,
    union_by_name,
)
from chartverse.operators.keyed import (
    anti_join,
    semi_join,
    approx_semi_join,
    lookup_join,
)
from chartverse.scratch import materialize

# Loosens the bounds that prune candidates, so that rounding never prunes a pair exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9

# Number of buckets that one Bloom filter can hold at a false positive rate of about 2%.
_BUCKETS_PER_FILTER = 1 << 22


def find_similar_names(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    *,
    miss_rate: float = 0.003,
    band_width: int = 6,
    crowd: int = 64,
) -> DataFrame:
    """Fuzzy join two DataFrames on ``name``, returning ``left_name``, ``right_name`` and the exact ``similarity``.

    A pair exactly at ``threshold`` is missed with probability ``miss_rate``, and more similar pairs far less
    often. Wider bands cost more hashing and generate fewer false positives. A bucket is skewed if it holds
    more pairs, or more names from one side, than ``crowd`` squared.
    """
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-min(threshold**band_width, 1 - miss_rate))
    )
    multipliers = (
        np.random.default_rng(0).integers(
            2**32, size=(num_bands, band_width), dtype=np.uint32
        )
        | 1
    )
    names = _sketch_names(left, right)
    members = _split_skewed_buckets(
        _assign_lsh_buckets(names, multipliers), names, threshold, crowd
    )

    total_size = col("left_size") + col("right_size")
    min_overlap = total_size * (threshold / (1 + threshold) - _FLOAT_TOLERANCE)
    # Each bit in which two bitmaps differ implies at least one trigram that only one of the names has.
    hamming_distance = expr(
        "bit_count(left_low_bits ^ right_low_bits) + bit_count(left_high_bits ^ right_high_bits)"
    )
    candidates = (
        _select_side(members, "left")
        .join(_select_side(members, "right"), expr("left_bucket = right_bucket"))
        .filter(
            least("left_reach", "right_reach", (total_size - hamming_distance) / 2)
            >= min_overlap
        )
        .select("left_id", "right_id")
        .distinct()
    )
    pairs = candidates.join(_select_side(names, "left"), "left_id").join(
        _select_side(names, "right"), "right_id"
    )
    overlaps = with_expensive_column(
        pairs,
        "overlap",
        size(array_intersect(_trigram_set("left_name"), _trigram_set("right_name"))),
    )
    similarity = expr("overlap / (left_size + right_size - overlap)")
    return overlaps.filter(similarity >= threshold).select(
        "left_name", "right_name", similarity.alias("similarity")
    )


def _select_side(rows: DataFrame, side: str) -> DataFrame:
    return rows.filter(col("side") == side).toDF(
        *(f"{side}_{name}" for name in rows.columns)
    )


def _sketch_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Assign each distinct name per side an ``id``, and compute the ``size`` and bitmap of its trigram set.

    Each trigram toggles one of 128 bits with XOR, so shared trigrams never mask the differences between names.
    """
    combined = union_by_name(
        [
            left.selectExpr("'left' AS side", "name"),
            right.selectExpr("'right' AS side", "name"),
        ]
    )
    names = combined.filter("length(name) >= 3").distinct()
    hashed = with_expensive_column(
        names, "hashes", transform(_trigram_set("name"), lambda gram: F.hash(gram))
    )
    toggle_bit = "(bits, place) -> bits ^ shiftleft(1L, place & 63)"
    sketches = hashed.selectExpr(
        "side",
        "name",
        "monotonically_increasing_id() AS id",
        "size(hashes) AS size",
        f"aggregate(filter(hashes, place -> place < 0), 0L, {toggle_bit}) AS low_bits",
        f"aggregate(filter(hashes, place -> place >= 0), 0L, {toggle_bit}) AS high_bits",
    )
    return materialize(sketches, "names")


def _assign_lsh_buckets(names: DataFrame, multipliers: np.ndarray) -> DataFrame:
    """Return one row per name and bucket, pruning most rows of the larger side whose bucket has no match.

    A Bloom filter of the smaller side's buckets drops those rows before any shuffle. It has a fixed size, so
    bands are processed in batches to keep it sparse.
    """
    left_count, right_count = names.selectExpr(
        "count_if(side = 'left')", "count_if(side = 'right')"
    ).first()
    is_smaller_side = col("side") == ("left" if left_count <= right_count else "right")
    bands_per_batch = max(
        _BUCKETS_PER_FILTER // max(min(left_count, right_count), 1), 1
    )

    parts = []
    for start in range(0, len(multipliers), bands_per_batch):
        bucket = explode(
            _lsh_buckets("name", multipliers[start : start + bands_per_batch])
        )
        members = names.withColumn("bucket", bucket).drop("name")
        smaller_side = materialize(members.filter(is_smaller_side), "members")
        larger_side = approx_semi_join(
            members.filter(~is_smaller_side), smaller_side.select("bucket"), "bucket"
        )
        parts += [smaller_side, materialize(larger_side, "members")]
    return union_by_name(parts)


def _split_skewed_buckets(
    members: DataFrame, names: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Split skewed buckets. ``reach`` bounds a member's overlap with a name that shares only that bucket."""
    members = members.withColumn("reach", col("size"))
    load = expr(
        "greatest(count_if(side = 'left'), 1) * greatest(count_if(side = 'right'), 1) AS load"
    )
    skewed_buckets = materialize(
        members.groupBy("bucket").agg(load).filter(col("load") > crowd**2), "crowded"
    )
    if skewed_buckets.isEmpty():
        return members

    skewed_members = materialize(
        semi_join(members, skewed_buckets, ["bucket"]).drop("reach"), "in_crowd"
    )
    skewed_names = materialize(
        semi_join(names.select("id", "size", "name"), skewed_members, ["id"]), "names"
    )
    rebucketed = skewed_members.join(_rarest_grams(skewed_names, threshold), "id")
    rebucketed = rebucketed.withColumn("bucket", xxhash64("bucket", "gram")).drop(
        "gram"
    )
    return union_by_name(
        [
            anti_join(members, skewed_buckets, ["bucket"]),
            materialize(rebucketed, "split"),
        ]
    )


def _rarest_grams(names: DataFrame, threshold: float) -> DataFrame:
    """Return enough of each name's rarest trigrams that any similar name must share one (prefix filtering)."""
    gram_sets = names.select("id", "size", _trigram_set("name").alias("grams"))
    gram_counts = materialize(
        gram_sets.selectExpr("explode(grams) AS gram").groupBy("gram").count(),
        "gram_counts",
    )
    # Shuffle one row per name, then explode and rank locally. An explicit partition count keeps tasks small.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = gram_sets.repartition(num_partitions, "id").selectExpr(
        "id", "size", "explode(grams) AS gram"
    )
    ranked = lookup_join(
        grams, broadcast_if_small(gram_counts, "64"), ["gram"]
    ).selectExpr(
        "*",
        "size + 1 - row_number() OVER (PARTITION BY id ORDER BY count, gram) AS reach",
    )
    in_prefix = col("reach") >= col("size") * (threshold - _FLOAT_TOLERANCE)
    return ranked.filter(in_prefix).select("id", "gram", "reach")


def _trigram_set(name: str) -> Column:
    """Return a name's distinct trigrams. They are computed on demand, being several times the name's size."""

    def extract_trigrams(names):
        grams, offsets = _encode_trigrams(names)
        return pa.ListArray.from_arrays(offsets, grams.view(np.int64))

    return array_distinct(arrow_udf(extract_trigrams, "array<bigint>")(name))


def _lsh_buckets(name: str, multipliers: np.ndarray) -> Column:
    """Return one bucket per band (row of ``multipliers``). Names collide with probability ``similarity ** width``."""

    def compute_buckets(names):
        grams, offsets = _encode_trigrams(names)
        hashes = _splitmix64(grams).astype(np.uint32)
        buckets = np.zeros((len(multipliers), len(names)), np.uint64)
        for band, hash_idx in np.ndindex(multipliers.shape):
            min_hashes = np.minimum.reduceat(
                hashes * multipliers[band, hash_idx], offsets[:-1]
            )
            buckets[band] = _splitmix64(buckets[band] ^ min_hashes)
        return pa.ListArray.from_arrays(
            np.arange(len(offsets)) * len(buckets), buckets.T.ravel().view(np.int64)
        )

    return arrow_udf(compute_buckets, "array<bigint>")(name)


def _encode_trigrams(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams, each packed as three 21-bit code points in one integer, and each name's offset."""
    code_points = np.frombuffer(
        "".join(names.to_pylist()).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    packed = (
        code_points << np.uint64(42)
        | np.roll(code_points, -1) << np.uint64(21)
        | np.roll(code_points, -2)
    )
    lengths = pc.utf8_length(names).to_numpy()
    end_offsets = lengths.cumsum()
    return (
        np.delete(packed, np.r_[end_offsets - 2, end_offsets - 1]),
        np.r_[0, (lengths - 2).cumsum()],
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(multiplier)
    return values
