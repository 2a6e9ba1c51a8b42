"""Find stored tracks with missing lyrics and merge backfill results into the lyrics store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartverse.functions.text import empty_to_null, has_text
from chartverse.operators.keyed import (
    first_per_key,
    semi_join,
    lookup_join,
    apply_non_null_updates,
)
from chartverse.schemas import LYRICS_COLUMNS, LYRICS_VALUES, TRACK_KEY, TRACK_NAMES

# Wrap the join key in a struct to make full joins null-safe; null URIs would not match as plain columns.
_TRACK_KEY_STRUCT = f"struct({', '.join(TRACK_KEY)}) AS track"


def with_text(df: DataFrame) -> DataFrame:
    """Return the rows whose lyrics are neither null nor empty."""
    return df.filter("lyrics != ''")


def filter_missing_lyrics(df: DataFrame) -> DataFrame:
    return df.filter("lyrics IS NULL OR lyrics = ''")


def nullify_empty_lyrics(df: DataFrame) -> DataFrame:
    return df.withColumn("lyrics", empty_to_null("lyrics"))


def get_pending_tracks(catalog_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the catalog tracks stored without lyrics. Tracks absent from the store are not pending."""
    return semi_join(catalog_df, filter_missing_lyrics(stored_df), TRACK_KEY)


def get_track_status(catalog_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return every track in the catalog or the store, with its catalog names and its ``status`` in the store."""
    tracks_df = catalog_df.selectExpr(
        _TRACK_KEY_STRUCT, *TRACK_NAMES, "true AS is_listed"
    )
    lyrics_flags_df = stored_df.select(
        expr(_TRACK_KEY_STRUCT), has_text("lyrics").alias("is_filled")
    )
    return tracks_df.join(lyrics_flags_df, "track", "full").selectExpr(
        "track.*",
        *TRACK_NAMES,
        """CASE
            WHEN is_filled IS NULL THEN 'not_stored'
            WHEN is_filled THEN 'filled'
            WHEN is_listed THEN 'pending'
            ELSE 'not_cataloged'
        END AS status""",
    )


def get_first_results(results_df: DataFrame) -> DataFrame:
    """Return each track's earliest result if it has lyrics. Later results are ignored even if it does not."""
    return with_text(first_per_key(results_df, TRACK_KEY, ["result_id"])).selectExpr(
        *LYRICS_COLUMNS, "result_id"
    )


def merge_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge the non-null values of one update per track into the store and flag those rows as ``updated``."""
    return apply_non_null_updates(
        stored_df.selectExpr(*LYRICS_COLUMNS),
        updates_df.selectExpr(*LYRICS_COLUMNS),
        TRACK_KEY,
        "updated",
    )


def upsert_results(stored_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Upsert results for tracks without stored lyrics and label each row with its ``action``.

    A new track is ``inserted`` even if no lyrics were found. An existing track is ``recovered`` if its result
    has lyrics, and is then updated with the result's non-null values. Rows that already have lyrics bypass the
    join, so most of the store is copied without a shuffle.
    """
    values_expr = f"struct({', '.join(LYRICS_VALUES)})"
    missing_df = nullify_empty_lyrics(filter_missing_lyrics(stored_df)).selectExpr(
        _TRACK_KEY_STRUCT, f"{values_expr} AS stored"
    )
    joined_df = missing_df.join(
        results_df.selectExpr(_TRACK_KEY_STRUCT, f"{values_expr} AS result"),
        "track",
        "full",
    ).selectExpr(
        "*",
        """CASE
            WHEN stored IS NULL THEN 'inserted'
            WHEN result.lyrics != '' THEN 'recovered'
            ELSE 'kept'
        END AS action""",
    )
    merge_exprs = [
        f"coalesce(IF(action = 'kept', NULL, result.{name}), stored.{name}) AS {name}"
        for name in LYRICS_VALUES
    ]
    unchanged_df = with_text(stored_df).selectExpr(*LYRICS_COLUMNS, "'kept' AS action")
    return unchanged_df.unionByName(
        joined_df.selectExpr("track.*", *merge_exprs, "action")
    )


def diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of the store and return the later one's rows, each labelled with its ``action``."""
    previous_flags_df = before_df.select(
        *TRACK_KEY, has_text("lyrics").alias("had_text")
    )
    return lookup_join(
        nullify_empty_lyrics(after_df), previous_flags_df, TRACK_KEY
    ).selectExpr(
        *LYRICS_COLUMNS,
        """CASE
            WHEN had_text IS NULL THEN 'inserted'
            WHEN NOT had_text AND lyrics IS NOT NULL THEN 'recovered'
            ELSE 'kept'
        END AS action""",
    )
