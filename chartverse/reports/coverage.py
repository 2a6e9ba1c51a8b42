"""Lyrics coverage and backfill priority, weighted by chart performance.

Stream totals that overflow bigint are reported as null. Shares and priorities still use the exact totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lower

from chartverse.functions.text import main_artist, search_term
from chartverse.functions.totals import exact_sum_sql, try_cast_long_sql
from chartverse.operators.backfill import get_pending_tracks, with_text
from chartverse.operators.catalog import with_search_term
from chartverse.operators.charts import deduplicate_lines
from chartverse.operators.keyed import flag_existing_keys, lookup_join, top_n_per_key
from chartverse.operators.search import RELEASE_PARTS, best_hits
from chartverse.schemas import TRACK_KEY


def weekly_coverage(charts: DataFrame, stored_lyrics: DataFrame) -> DataFrame:
    """Compute lyrics coverage of chart entries and streams per market and week."""
    entries = _flag_has_text(
        deduplicate_lines(charts, "market", "chart_date", "uri", "rank", "streams"),
        stored_lyrics,
    )
    weekly_totals = entries.groupBy("market", "chart_date").agg(
        expr("count(*) AS entries"),
        expr("count_if(has_text) AS entries_with_text"),
        expr(exact_sum_sql("streams")).alias("total_streams"),
        expr(exact_sum_sql("IF(has_text, streams, 0)")).alias("streams_with_text"),
        expr("min(rank) FILTER (WHERE NOT has_text) AS best_missing_rank"),
    )
    coverage = weekly_totals.selectExpr(
        "* EXCEPT (best_missing_rank)",
        "try_divide(double(streams_with_text), double(total_streams)) AS stream_share",
        "best_missing_rank",
    )
    return _report(coverage, "total_streams", "streams_with_text")


def artist_coverage(charts: DataFrame, stored_lyrics: DataFrame) -> DataFrame:
    """Compute lyrics coverage of tracks and streams per main artist."""
    lines = deduplicate_lines(
        charts.filter("uri IS NOT NULL"), "uri", "artist_names", "streams"
    )
    track_totals = lines.groupBy(
        lower(main_artist("artist_names")).alias("main_artist"), "uri"
    ).agg(expr("count(*) AS entries"), expr(exact_sum_sql("streams")).alias("streams"))
    return (
        _flag_has_text(track_totals, stored_lyrics)
        .groupBy("main_artist")
        .agg(
            expr("sum(entries) AS entries"),
            expr("count(*) AS tracks"),
            expr("count_if(has_text) AS tracks_with_text"),
            expr(try_cast_long_sql("sum(streams)")).alias("total_streams"),
            expr(try_cast_long_sql("sum(IF(has_text, 0, streams))")).alias(
                "missing_streams"
            ),
        )
    )


def backfill_priority(
    charts: DataFrame, catalog: DataFrame, stored_lyrics: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` pending tracks per dataset, ranked by total streams."""
    lines = deduplicate_lines(charts, "uri", "streams")
    stream_totals = lines.groupBy("uri").agg(
        expr(exact_sum_sql("streams")).alias("total_streams")
    )
    pending = get_pending_tracks(catalog.filter("uri IS NOT NULL"), stored_lyrics)
    pending_totals = pending.join(stream_totals, "uri", "left").fillna(
        {"total_streams": 0}
    )
    top_tracks = top_n_per_key(
        pending_totals, ["dataset"], [desc("total_streams"), "uri"], limit, "priority"
    )
    priorities = with_search_term(top_tracks).select(
        "dataset", "priority", "uri", "search_term", "total_streams"
    )
    return _report(priorities, "total_streams")


def track_facts(
    charts: DataFrame, catalog: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return each catalog track's chart statistics and the release date of its search term's best hit."""
    chart_stats = (
        deduplicate_lines(charts, "uri", "market", "chart_date", "rank", "streams")
        .groupBy("uri")
        .agg(
            expr("min(chart_date) AS first_week"),
            expr("max(chart_date) AS last_week"),
            expr("count(DISTINCT chart_date) AS weeks"),
            expr("count(DISTINCT market) AS markets"),
            expr("min(rank) AS best_rank"),
            expr(exact_sum_sql("streams")).alias("total_streams"),
        )
    )
    release_date_sql = "date(try_make_timestamp_ntz(release_year, release_month, release_day, 0, 0, 0))"
    releases = best_hits(searches, list(RELEASE_PARTS)).selectExpr(
        "query",
        f"IF(release_year BETWEEN 1 AND 9999, {release_date_sql}, NULL) AS release_date",
    )
    tracks = catalog.filter("uri IS NOT NULL").select(
        *TRACK_KEY, search_term().alias("query")
    )
    facts = (
        lookup_join(tracks, releases, ["query"])
        .join(chart_stats, "uri", "left")
        .fillna(0, ["weeks", "markets", "total_streams"])
    )
    return _report(facts, "total_streams").selectExpr(
        "dataset",
        *chart_stats.columns,
        "release_date",
        "datediff(first_week, release_date) AS days_to_chart",
    )


def _report(df: DataFrame, *total_cols: str) -> DataFrame:
    return df.withColumns({name: expr(try_cast_long_sql(name)) for name in total_cols})


def _flag_has_text(df: DataFrame, stored_lyrics: DataFrame) -> DataFrame:
    """Add ``has_text``, which is true if the URI has stored lyrics in any dataset and false for null URIs."""
    uris_with_lyrics = (
        with_text(stored_lyrics).filter("uri IS NOT NULL").select("uri").distinct()
    )
    return flag_existing_keys(df, uris_with_lyrics, ["uri"], "has_text")
