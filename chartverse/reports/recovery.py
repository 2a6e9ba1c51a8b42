"""Recover missing lyrics for tracks and queries from data already fetched, without additional requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from chartverse.functions.guards import PASSED
from chartverse.functions.text import normalize_whitespace
from chartverse.operators.backfill import filter_missing_lyrics
from chartverse.operators.keyed import first_per_key, lookup_join
from chartverse.operators.pages import get_latest_pages
from chartverse.operators.search import get_latest_hits, with_hit_verdicts
from chartverse.schemas import TRACK_KEY


def recover_lyrics_from_clusters(
    clusters: DataFrame, stored_lyrics: DataFrame
) -> DataFrame:
    """For each stored track without lyrics, return the lyrics of another release of the same song.

    Conflicts within a cluster are resolved by the most frequent lyrics (``votes``), with ties broken by the
    lowest URI, which is reported as ``donor_uri``. Whitespace-only lyrics are excluded.
    """
    donors = stored_lyrics.filter(normalize_whitespace("lyrics") != "").join(
        clusters, "uri"
    )
    candidates = donors.groupBy("cluster_uri", "lyrics").agg(
        expr("min(uri) AS donor_uri"), expr("count(*) AS votes")
    )
    top_lyrics = first_per_key(
        candidates, ["cluster_uri"], [desc("votes"), "donor_uri", "lyrics"]
    )
    pending = (
        filter_missing_lyrics(stored_lyrics).select(*TRACK_KEY).join(clusters, "uri")
    )
    return lookup_join(pending, top_lyrics, ["cluster_uri"], "inner").select(
        *TRACK_KEY, "donor_uri", "votes", "lyrics"
    )


def later_hits_with_text(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Find queries whose best hit has no lyrics but a lower-ranked hit that passes the guards does.

    The cascade only uses the best hit. ``same_artists`` distinguishes another page for the same song from a
    different song with the same title.
    """
    hits = get_latest_hits(searches, ["full_title", "url", "artist_names"])
    passing_hits = with_hit_verdicts(hits).filter(col("verdict") == PASSED)
    page_flags = get_latest_pages(pages).selectExpr(
        "url", "lyrics IS NOT NULL AS has_text"
    )
    hit_sql = "struct(hit_idx, url, artist_names)"
    hits_by_query = (
        lookup_join(passing_hits, page_flags, ["url"])
        .groupBy("query")
        .agg(
            expr(f"min({hit_sql}) AS best"),
            expr(f"min({hit_sql}) FILTER (WHERE has_text) AS later"),
        )
    )
    return hits_by_query.filter("later.hit_idx > best.hit_idx").selectExpr(
        "query",
        "best.url AS best_url",
        "later.hit_idx",
        "later.url",
        "later.artist_names <=> best.artist_names AS same_artists",
    )
