"""Deduplicate weekly chart rows into one row per track."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from chartverse.functions.text import search_term, simplify_title, build_search_term
from chartverse.operators.frames import with_expensive_column
from chartverse.operators.keyed import first_per_key
from chartverse.schemas import TRACK_KEY, TRACK_NAMES


def latest_line_order() -> list[Column | str]:
    """Return the deterministic, latest-first ordering used to pick the chart line that supplies a track's names."""
    return [desc("chart_date"), desc("source_file"), "dataset", "line_no"]


def get_latest_lines(charts_df: DataFrame, keys: Sequence[str] = ("uri",)) -> DataFrame:
    """Return the latest chart line for each track. All lines with a null URI count as one track."""
    # URIs share a long prefix, which defeats the sort's prefix comparison; sorting by a hash first restores it.
    hashed_df = charts_df.withColumn("_hash", xxhash64(*keys))
    return first_per_key(hashed_df, ["_hash", *keys], latest_line_order()).drop("_hash")


def with_search_term(tracks_df: DataFrame) -> DataFrame:
    return tracks_df.withColumn("search_term", search_term())


def unique_tracks(charts_df: DataFrame) -> DataFrame:
    """Return one row per URI with the names from its latest line. Search terms are derived after deduplication."""
    return with_search_term(
        get_latest_lines(charts_df).selectExpr(*TRACK_KEY, *TRACK_NAMES)
    )


def get_first_seen_tracks(charts_df: DataFrame) -> DataFrame:
    """Return the earliest landed row for each URI, with its landing time as ``added_at``."""
    first_seen_df = first_per_key(
        charts_df, ["uri"], ["landed_at", *latest_line_order()]
    )
    return first_seen_df.select(
        "uri",
        *TRACK_NAMES,
        search_term().alias("search_term"),
        expr("landed_at AS added_at"),
    )


def with_queries(tracks_df: DataFrame) -> DataFrame:
    """Add the three search query columns: ``term``, ``title`` and ``title_again``.

    ``title_again`` is the title simplified twice, which shortens a few titles further.
    """
    with_title_df = with_expensive_column(
        tracks_df, "title", simplify_title("track_name")
    )
    return with_title_df.withColumns(
        {
            "term": build_search_term("title", "artist_names"),
            "title_again": simplify_title("title"),
        }
    )
