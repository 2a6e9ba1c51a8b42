"""Deduplicate, look up and merge rows by key, using null-safe key comparison.

Keys may be heavily skewed. Rank limits are applied before the shuffle, and every join is
written so that adaptive query execution (AQE) can split its skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, broadcast, col, expr, row_number

from chartverse.operators.frames import fits_broadcast, union_by_name

SortOrder = Sequence[Column | str]

# Bloom filter size in 64-bit words, which is also the maximum number of rows broadcast.
_FILTER_WORDS = 1 << 20


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every input partition first, so a hot key sends few rows to the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    The null-safe comparison also enables skew join handling. Spark splits a skewed join only if both sides
    come straight from a shuffle and no later step relies on its partitioning. A null-safe join partitions by
    a derived key, so both conditions hold even between two aggregations on the same key.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``."""
    return lookup_join(df, keys_df.selectExpr(*keys), keys, "left_semi")


def approx_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join to the single-column ``keys_df`` without shuffling ``df``. May return false positives."""
    return split_by_approx_membership(df, keys_df, key)[0]


def split_by_approx_membership(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the single-column ``keys_df``.

    ``df`` is not shuffled, and rows with the same ``key`` go to the same output. The Bloom filter has a fixed
    size, so its false positive rate rises as ``keys_df`` grows beyond a few million keys.
    """
    (key_field,) = keys_df.schema

    def get_word_index_and_mask(col_name: str) -> tuple[Column, Column]:
        # Cast to a common type, since equal numbers of different widths hash differently.
        hash_expr = f"xxhash64(CAST({col_name} AS {key_field.dataType.simpleString()}))"
        mask = f"shiftleft(1L, int({hash_expr} >> 58)) | shiftleft(1L, int({hash_expr} >> 52))"
        return expr(f"pmod({hash_expr}, {_FILTER_WORDS})"), expr(mask)

    word_index, mask = get_word_index_and_mask(key_field.name)
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = get_word_index_and_mask(key)
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_bytes: str,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup_join`` for wide rows with few matches, without shuffling most unmatched rows.

    ``lookup_df`` is broadcast if the sum of its ``row_bytes`` is small enough. Otherwise only rows that may
    match on the first key are shuffled. Both inputs are read more than once, so they should be materialized.
    """
    if fits_broadcast(lookup_df, row_bytes):
        return lookup_join(df, broadcast(lookup_df), keys, how)
    candidates, unmatched = split_by_approx_membership(
        df, lookup_df.select(keys[0]), keys[0]
    )
    joined = lookup_join(candidates, lookup_df, keys, how)
    return (
        joined if how in ("inner", "left_semi") else union_by_name([joined, unmatched])
    )


def anti_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``keys_df``."""
    return lookup_join(df, keys_df.selectExpr(*keys), keys, "left_anti")


def flag_existing_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether the key exists in ``keys_df``, which has one row per key."""
    flagged = lookup_join(df, keys_df.selectExpr(*keys, f"true AS {flag_col}"), keys)
    return flagged.withColumn(flag_col, expr(f"{flag_col} IS NOT NULL"))


def apply_non_null_updates(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Update ``target`` with the non-null values of ``updates``; no row is inserted or deleted.

    ``updates`` has one row per key. ``flag_col`` marks the target rows that matched an update.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = lookup_join(
        target,
        updates.selectExpr(*keys, f"struct({', '.join(update_cols)}) AS _update"),
        keys,
    )
    return joined.selectExpr(
        *(
            (
                f"coalesce(_update.{name}, {name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in target.columns
        ),
        f"_update IS NOT NULL AS {flag_col}",
    )


def replace_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all target rows that have a matching key."""
    return anti_join(target, updates.select(*keys).distinct(), keys).unionByName(
        updates
    )
