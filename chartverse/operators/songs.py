"""Entity resolution for songs that appear under multiple tracks or spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from chartverse.functions.text import TERM_SEPARATOR, fold_accents, search_term
from chartverse.operators.components import connected_components, build_membership_edges
from chartverse.operators.keyed import anti_join, lookup_join
from chartverse.operators.search import best_hits, get_latest_songs
from chartverse.operators.similarity import find_similar_names
from chartverse.schemas import TRACK_NAMES
from chartverse.scratch import checkpoint, materialize


def cluster_tracks(charts: DataFrame, searches: DataFrame) -> DataFrame:
    """Cluster URIs that are transitively linked by a shared search term or matched song.

    A term matches at most one song, so that song can replace the term as the group key and only URIs become nodes.
    """
    track_names = (
        charts.filter("uri IS NOT NULL").select("uri", *TRACK_NAMES).distinct()
    )
    terms = track_names.select(col("uri").alias("node"), search_term().alias("query"))
    matched = lookup_join(
        terms, best_hits(searches, ["id"]).select("query", "id"), ["query"]
    )
    memberships = checkpoint(
        matched.selectExpr("node", "coalesce('song ' || id, 'term ' || query) AS group")
    )

    roots = connected_components(
        build_membership_edges(memberships.filter("group IS NOT NULL"))
    )
    clustered = lookup_join(
        memberships.select("node").distinct(), roots, ["node"]
    ).selectExpr("node", "coalesce(root, node) AS root")
    return lookup_join(clustered, roots.groupBy("root").count(), ["root"]).selectExpr(
        "node AS uri", "root AS cluster_uri", "zeroifnull(count) + 1 AS cluster_size"
    )


def suggest_songs(
    catalog: DataFrame, searches: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy match each unmatched search term against the songs returned by any search."""
    terms = (
        catalog.dropna(subset=TRACK_NAMES)
        .select(search_term().alias("query"))
        .distinct()
    )
    unmatched = anti_join(terms, best_hits(searches, []), ["query"])
    normalized_terms = materialize(
        unmatched.select(
            col("query").alias("search_term"), fold_accents("query").alias("name")
        ),
        "terms",
    )

    named_songs = get_latest_songs(searches, ["title", "artist_names", "url"]).dropna(
        subset=["title", "artist_names"]
    )
    song_name = concat("title", lit(TERM_SEPARATOR), "artist_names")
    songs = materialize(
        named_songs.select("id", "url", fold_accents(song_name).alias("name")), "songs"
    )

    return (
        find_similar_names(normalized_terms, songs, threshold)
        .join(normalized_terms.withColumnRenamed("name", "left_name"), "left_name")
        .join(songs.withColumnRenamed("name", "right_name"), "right_name")
        .select("search_term", "id", "url", "similarity")
    )
