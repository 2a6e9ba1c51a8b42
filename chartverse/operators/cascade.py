"""Select one lyrics source per track from multiple lookup attempts across two providers."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from chartverse.operators.answers import ParsedResponses, join_searches_to_texts
from chartverse.operators.catalog import with_queries
from chartverse.operators.keyed import lookup_join
from chartverse.schemas import TRACK_KEY, TRACK_NAMES


@dataclass(frozen=True)
class LookupAttempt:
    """A track lookup, defined by its provider, query column and ``lyrics_source`` label."""

    provider: str
    query: str
    label: str


# The labels match the lyrics_source values in existing stores.
ATTEMPTS = {
    "primary_term": LookupAttempt("primary", "term", "Genius 1"),
    "primary_title_again": LookupAttempt("primary", "title_again", "Genius 2"),
    "fallback_term": LookupAttempt("fallback", "term", "RapidApi 1"),
    "fallback_title": LookupAttempt("fallback", "title", "RapidApi 2"),
    "fallback_title_again": LookupAttempt("fallback", "title_again", "RapidApi 2"),
}


class CascadePolicy(StrEnum):
    """The precedence rule for selecting a lookup attempt.

    ``DEFAULT`` is the rule that existing stores were built with. It tries the title alone even when the full
    term returned lyrics, so it can select another artist's song with the same title. ``FIRST_TEXT`` stops at
    the first attempt that has lyrics.
    """

    DEFAULT = "default"
    FIRST_TEXT = "first_text"


_WINNER_EXPR_BY_POLICY = {
    CascadePolicy.DEFAULT: """CASE
        WHEN primary_term.state = 'EMPTY' THEN CASE
            WHEN fallback_term.state = 'TEXT' THEN fallback_term
            WHEN fallback_title.state = 'TEXT' THEN fallback_title
            ELSE primary_term
        END
        WHEN primary_title_again.state != 'NONE' THEN primary_title_again
        WHEN fallback_term.state = 'TEXT' THEN fallback_term
        WHEN fallback_title_again.state = 'TEXT' THEN fallback_title_again
    END""",
    CascadePolicy.FIRST_TEXT: """CASE
        WHEN primary_term.state = 'TEXT' THEN primary_term
        WHEN primary_title_again.state = 'TEXT' THEN primary_title_again
        WHEN fallback_term.state = 'TEXT' THEN fallback_term
        WHEN fallback_title_again.state = 'TEXT' THEN fallback_title_again
        WHEN primary_term.state = 'EMPTY' THEN primary_term
        WHEN primary_title_again.state = 'EMPTY' THEN primary_title_again
    END""",
}

_TRACK_COLUMNS = (*TRACK_KEY, *TRACK_NAMES, "term", "title", "title_again")


def explode_track_queries(tracks_df: DataFrame) -> DataFrame:
    """Explode each track into one row per distinct search ``query``, keeping at least one row per track.

    The term and title columns are reused if already present, as they are in this function's own output.
    """
    query_expr = "explode_outer(array_distinct(array_compact(array(term, title, title_again)))) AS query"
    queries_df = (
        tracks_df
        if set(_TRACK_COLUMNS) <= set(tracks_df.columns)
        else with_queries(tracks_df)
    )
    return queries_df.selectExpr(*_TRACK_COLUMNS, query_expr)


def gather_attempts(tracks_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return one row per track with a struct column per attempt, which is null if its query has no response.

    Each struct holds the attempt's ``label`` and all columns of ``resolved_df``, so pass only those needed.
    All attempts share one join, and ``resolved_df`` is read once. A common title is a hot key in that join
    only: the subsequent aggregation has at most six rows per track.
    """
    struct_fields = ", ".join(resolved_df.columns)
    attempt_exprs = [
        expr(
            f"first(struct('{attempt.label}' AS label, {struct_fields}))"
            f" FILTER (WHERE provider = '{attempt.provider}' AND query = {attempt.query}) AS {name}"
        )
        for name, attempt in ATTEMPTS.items()
    ]
    joined_df = lookup_join(
        explode_track_queries(tracks_df), resolved_df, ["query"]
    ).withColumn("_hash", xxhash64(*TRACK_KEY))
    # A track's rows rarely share a partition, so partial aggregation before the shuffle would only add a sort.
    return (
        joined_df.repartition("_hash")
        .groupBy("_hash", *_TRACK_COLUMNS)
        .agg(*attempt_exprs)
        .drop("_hash")
    )


def winner(policy: CascadePolicy = CascadePolicy.DEFAULT) -> Column:
    """Select one whole struct from ``gather_attempts``, so attempts are never mixed, or null if none matches."""
    return expr(_WINNER_EXPR_BY_POLICY[CascadePolicy(policy)])


def run_cascade(
    tracks_df: DataFrame,
    responses: ParsedResponses,
    policy: CascadePolicy = CascadePolicy.DEFAULT,
) -> DataFrame:
    """Return one row per track with its names and the selected attempt's query, label, lyrics and ``hit``.

    Unmatched tracks keep their term as ``search_term`` and are flagged with ``requires_callback``. Lyrics are
    joined only after an attempt is selected. That join uses the same keys as ``join_searches_to_texts``, so
    Spark reuses its shuffle and no page is parsed twice.
    """
    resolved_df = join_searches_to_texts(*responses).select(
        "provider", "query", "state", "hit", "target"
    )
    selected_df = gather_attempts(tracks_df, resolved_df).withColumn(
        "winner", winner(policy)
    )
    # To avoid skew, tracks without lyrics use their own URI and a null provider as the join key.
    keyed_df = selected_df.selectExpr(
        "*",
        "IF(winner.state = 'TEXT', winner.provider, NULL) AS provider",
        "IF(winner.state = 'TEXT', winner.target, uri) AS target",
    )
    lyrics_df = responses.texts.selectExpr(
        "provider", "request_key AS target", "lyrics"
    )
    return lookup_join(keyed_df, lyrics_df, ["target", "provider"]).selectExpr(
        *TRACK_KEY,
        *TRACK_NAMES,
        "coalesce(winner.query, term) AS search_term",
        "winner.label AS lyrics_source",
        "lyrics",
        "IF(winner IS NULL, true, NULL) AS requires_callback",
        "winner.hit",
    )


def try_fallback(tracks_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Look up lyrics using only the fallback provider, by term and then by title, and return the matched tracks."""
    lyrics_df = resolved_df.filter("state = 'TEXT'").select(
        "provider", "query", "lyrics"
    )
    selected_df = gather_attempts(tracks_df, lyrics_df).selectExpr(
        *TRACK_KEY, "coalesce(fallback_term, fallback_title) AS winner"
    )
    return selected_df.filter("winner IS NOT NULL").selectExpr(
        *TRACK_KEY,
        "winner.query AS search_term",
        "winner.label AS lyrics_source",
        "winner.lyrics",
    )


def enrich(
    tracks_df: DataFrame,
    responses: ParsedResponses,
    policy: CascadePolicy = CascadePolicy.DEFAULT,
) -> DataFrame:
    """Run the cascade and return rows in the lyrics store schema, taking ``artist_names`` from the selected hit."""
    return run_cascade(tracks_df, responses, policy).selectExpr(
        *TRACK_KEY,
        "hit.artist_names",
        "track_name",
        "search_term",
        "lyrics_source",
        "lyrics",
    )
