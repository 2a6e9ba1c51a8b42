"""Consistency checks across the catalog, the lyrics store and the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from chartverse.functions.text import main_artist, search_term
from chartverse.operators.answers import parse_responses_for_queries
from chartverse.operators.backfill import (
    get_pending_tracks,
    get_track_status,
    with_text,
)
from chartverse.operators.cascade import enrich, explode_track_queries
from chartverse.operators.catalog import get_latest_lines, with_queries
from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import flag_existing_keys, lookup_join
from chartverse.operators.pages import INSTRUMENTAL_NOTICE
from chartverse.schemas import DATASETS, TRACK_KEY, Responses
from chartverse.scratch import materialize

_RUN_COUNTS = (
    "unique_tracks",
    "appended",
    "written",
    "already_filled",
    "pending",
    "recovered",
    "not_stored",
)


def dry_run(
    charts: DataFrame,
    catalog: DataFrame,
    stored_lyrics: DataFrame,
    responses: Responses,
) -> DataFrame:
    """Return the row counts a catalog run and a backfill would produce per dataset, without modifying any store."""
    dataset_flags = charts.groupBy("uri").agg(
        *(expr(f"bool_or(dataset = '{name}') AS in_{name}") for name in DATASETS)
    )
    chart_tracks = dataset_flags.selectExpr(
        "uri",
        "stack(2, 'old', in_old, true, 'new', in_new, NOT in_old) AS (dataset, charted, eligible)",
    )
    catalog_flags = flag_existing_keys(
        chart_tracks.filter("charted"), catalog, TRACK_KEY, "listed"
    ).selectExpr(
        "dataset", "true AS unique_tracks", "eligible AND NOT listed AS appended"
    )
    store_flags = get_track_status(catalog, stored_lyrics).selectExpr(
        "dataset",
        "status != 'not_stored' AS written",
        "status = 'filled' AS already_filled",
        "status = 'pending' AS pending",
        "status = 'not_stored' AS not_stored",
    )
    pending = get_pending_tracks(catalog, stored_lyrics)
    retries = enrich(
        pending, parse_responses_for_queries(responses, explode_track_queries(pending))
    )
    flags = union_by_name(
        [
            catalog_flags,
            store_flags,
            retries.selectExpr("dataset", "lyrics IS NOT NULL AS recovered"),
        ]
    )

    def build_counts_sql(dataset: str) -> str:
        counts_sql = ", ".join(
            f"count_if(dataset = '{dataset}' AND {name}) AS {name}"
            for name in _RUN_COUNTS
        )
        return f"struct('{dataset}' AS dataset, {counts_sql})"

    return flags.selectExpr(
        f"inline(array({', '.join(map(build_counts_sql, DATASETS))}))"
    )


def catalog_drift(charts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find catalog rows whose names differ from their latest chart line, and flag search term changes."""
    latest_names = get_latest_lines(charts.filter("uri IS NOT NULL")).selectExpr(
        "uri", "artist_names AS latest_artists", "track_name AS latest_title"
    )
    stored_names = catalog.selectExpr(
        *TRACK_KEY, "artist_names AS stored_artists", "track_name AS stored_title"
    )
    stale = stored_names.join(latest_names, "uri").filter(
        "NOT (stored_artists <=> latest_artists AND stored_title <=> latest_title)"
    )
    same_term = search_term("stored_title", "stored_artists").eqNullSafe(
        search_term("latest_title", "latest_artists")
    )
    return stale.select(
        *stored_names.columns,
        "latest_artists",
        "latest_title",
        (~same_term).alias("term_changed"),
    )


def shared_queries(catalog: DataFrame) -> DataFrame:
    """Find search terms and title-only queries shared by multiple tracks, which all get the same match."""
    queries = with_queries(catalog.filter("uri IS NOT NULL")).select(
        "uri",
        lower(main_artist("artist_names")).alias("artist"),
        expr("stack(2, 'term', term, 'title', title_again) AS (query_level, query)"),
    )
    query_stats = (
        queries.filter("query IS NOT NULL")
        .groupBy("query_level", "query")
        .agg(
            expr("count(DISTINCT uri) AS tracks"),
            expr("count(DISTINCT artist) AS main_artists"),
            expr("min(uri) AS first_uri"),
        )
    )
    return query_stats.filter("tracks > 1")


def find_integrity_violations(
    charts: DataFrame, catalog: DataFrame, stored_lyrics: DataFrame
) -> DataFrame:
    """Check integrity across the charts, catalog and lyrics store, returning one row per track and ``problem``."""
    source_flags = union_by_name(
        [
            charts.selectExpr(*TRACK_KEY, "true AS charted"),
            catalog.selectExpr(
                *TRACK_KEY,
                "true AS listed",
                "artist_names IS NULL OR track_name IS NULL AS unnamed",
            ),
            stored_lyrics.selectExpr(*TRACK_KEY, "true AS stored"),
        ]
    )
    flag_cols = ("charted", "listed", "unnamed", "stored")
    tracks = source_flags.groupBy(*TRACK_KEY).agg(
        *(expr(f"count_if({flag}) > 0 AS {flag}") for flag in flag_cols)
    )
    # After aggregation, each URI's window partition has at most one row per dataset.
    cross_dataset_flags = tracks.selectExpr(
        "*",
        "bool_or(charted) OVER (PARTITION BY uri) AS charted_anywhere",
        "bool_or(listed) OVER (PARTITION BY uri) AS listed_anywhere",
        "bool_or(listed AND dataset = 'old') OVER (PARTITION BY uri) AS listed_as_old",
    )
    checks_sql = """explode(map(
        'not_enriched', listed AND NOT stored,
        'in_both_catalogs', listed AND dataset = 'new' AND listed_as_old,
        'never_charted', listed AND NOT charted_anywhere,
        'no_term', unnamed,
        'orphan_lyrics', stored AND NOT listed,
        'not_cataloged', charted AND NOT listed_anywhere
    )) AS (problem, applies)"""
    return (
        cross_dataset_flags.selectExpr(*TRACK_KEY, checks_sql)
        .filter("applies")
        .drop("applies")
    )


def texts_shared_across_artists(
    catalog: DataFrame, stored_lyrics: DataFrame
) -> DataFrame:
    """Find stored rows whose lyrics also appear on another artist's track, which suggests an incorrect match.

    Lyrics are compared by SHA-256 digest, so the full text is read once and never shuffled.
    """
    digests = stored_lyrics.filter(
        rf"lyrics RLIKE r'\S' AND lyrics != '{INSTRUMENTAL_NOTICE}'"
    ).selectExpr(*TRACK_KEY, "unhex(sha2(lyrics, 256)) AS digest")
    artists = catalog.filter("artist_names IS NOT NULL").select(
        *TRACK_KEY, lower(main_artist("artist_names")).alias("main_artist")
    )
    track_digests = materialize(digests.join(artists, list(TRACK_KEY)), "digests")
    digest_stats = track_digests.groupBy("digest").agg(
        expr("min(uri) AS group_uri"),
        expr("count(*) AS group_rows"),
        expr("count(DISTINCT main_artist) AS group_artists"),
    )
    return lookup_join(
        track_digests, digest_stats.filter("group_artists > 1"), ["digest"], "inner"
    ).drop("digest")


def lyrics_length_stats(stored_lyrics: DataFrame) -> DataFrame:
    """Summarize lyrics lengths per source, using approximate quantiles with a relative rank error of 0.0001."""
    lengths = with_text(stored_lyrics).selectExpr(
        "lyrics_source", "length(lyrics) AS length"
    )
    length_stats = lengths.groupBy("lyrics_source").agg(
        expr("count(*) AS texts"),
        expr("min(length) AS min_length"),
        expr("percentile_approx(length, array(0.05, 0.5, 0.95), 10000) AS quantiles"),
        expr("max(length) AS max_length"),
    )
    return length_stats.selectExpr(
        "lyrics_source",
        "texts",
        "min_length",
        "quantiles[0] AS p05",
        "quantiles[1] AS p50",
        "quantiles[2] AS p95",
        "max_length",
    )
