"""Reports on track-to-song matching outcomes and match quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, first, struct, when

from chartverse.functions.guards import PASSED
from chartverse.functions.text import normalize_name, main_artist, distinct_lyric_words
from chartverse.operators.cascade import CascadePolicy, gather_attempts, winner
from chartverse.operators.catalog import with_queries
from chartverse.operators.keyed import first_per_key, lookup_join
from chartverse.operators.pages import INSTRUMENTAL_NOTICE
from chartverse.operators.search import get_latest_hits, with_hit_verdicts
from chartverse.schemas import TRACK_KEY


def primary_attempts(catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return both primary provider attempts for each track, including any the cascade would skip."""
    attempts = with_queries(catalog).selectExpr(
        *TRACK_KEY, "stack(2, 1, term, 2, title_again) AS (attempt, query)"
    )
    return lookup_join(
        attempts, resolved.filter("provider = 'primary'"), ["query"]
    ).selectExpr(
        *attempts.columns,
        "searched_at IS NOT NULL AS landed",
        "search_status AS status",
        "coalesce(state, 'NONE') AS state",
        "target AS url",
    )


def unresolved_terms(catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count tracks that no provider matched, by search term. A hit without lyrics still counts as a match."""
    unmatched = _attempts_without_text(catalog, resolved).filter(winner().isNull())
    counts = unmatched.groupBy("term").count()
    return counts.selectExpr(
        "term AS search_term", "true AS requires_callback", "count AS tracks"
    )


def outcome_counts_by_source(catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count tracks by their outcome at each source, including how many get lyrics under each cascade policy."""
    states = _with_policy_winners(_attempts_without_text(catalog, resolved)).selectExpr(
        "coalesce(primary_term.state, 'NONE') AS term_state",
        "coalesce(primary_title_again.state, 'NONE') AS title_state",
        """CASE
            WHEN fallback_term.state = 'TEXT' THEN 'term'
            WHEN fallback_title_again.state = 'TEXT' THEN 'title'
            ELSE 'none'
        END AS fallback_state""",
        "by_default",
        "by_first_text",
    )
    return states.groupBy("term_state", "title_state", "fallback_state").agg(
        expr("count(*) AS tracks"),
        expr("count_if(by_default.state = 'TEXT') AS text_default"),
        expr("count_if(by_first_text.state = 'TEXT') AS text_first"),
    )


def policy_differences(catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Find tracks whose lyrics differ between policies. Lyrics are shuffled and compared as SHA-256 digests."""
    winners = _with_policy_winners(
        _attempts_without_text(catalog, resolved, "unhex(sha2(lyrics, 256)) AS digest")
    )
    return winners.filter("NOT by_default.digest <=> by_first_text.digest").selectExpr(
        *TRACK_KEY,
        """CASE
            WHEN by_default.digest IS NULL THEN 'gained'
            WHEN by_first_text.digest IS NULL THEN 'lost'
            ELSE 'replaced'
        END AS effect""",
        "by_default.label AS default_source",
        "by_first_text.label AS first_text_source",
    )


def suspect_matches(catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Find tracks whose selected hit does not credit their main artist, comparing normalized names."""
    winners = _attempts_without_text(
        catalog, resolved, "hit.artist_names AS hit_artists"
    ).withColumns({"winner": winner(), "main_artist": main_artist("artist_names")})
    matches = winners.selectExpr(
        *TRACK_KEY,
        "winner.query AS search_term",
        "winner.label AS lyrics_source",
        "main_artist",
        "winner.hit_artists",
        "winner.state = 'TEXT' AS has_text",
    )
    return matches.filter(
        ~normalize_name("hit_artists").contains(normalize_name("main_artist"))
    )


def provider_text_similarity(resolved: DataFrame) -> DataFrame:
    """Compute word-level Jaccard similarity for each query that has lyrics from both providers.

    A low score indicates that one provider matched a different song. If the lyrics cannot be compared,
    ``agreement`` is null and ``not_compared`` gives the reason: ``instrumental`` or ``no_words``.
    """
    words = when(col("lyrics") != INSTRUMENTAL_NOTICE, distinct_lyric_words("lyrics"))
    texts = resolved.filter("state = 'TEXT'").select(
        "query", "provider", struct(words.alias("words")).alias("text")
    )
    text_pairs = (
        texts.groupBy("query")
        .pivot("provider", ["primary", "fallback"])
        .agg(first("text"))
        .dropna()
    )
    skip_reason_sql = """CASE
        WHEN primary.words IS NULL OR fallback.words IS NULL THEN 'instrumental'
        WHEN size(primary.words) = 0 OR size(fallback.words) = 0 THEN 'no_words'
    END"""
    overlap_sql, union_sql = (
        f"size({fn}(primary.words, fallback.words))"
        for fn in ("array_intersect", "array_union")
    )
    return text_pairs.selectExpr(
        "query",
        "zeroifnull(array_size(primary.words)) AS primary_words",
        "zeroifnull(array_size(fallback.words)) AS fallback_words",
        f"IF({skip_reason_sql} IS NULL, {overlap_sql} / {union_sql}, NULL) AS agreement",
        f"{skip_reason_sql} AS not_compared",
    )


def guard_accuracy(searches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the share of manually reviewed hits labeled as correct matches, per guard verdict."""
    hit_key = ["query", "url"]
    labels = first_per_key(
        reviews.filter("is_match IS NOT NULL"),
        hit_key,
        [desc("reviewed_at"), desc("review_id")],
    )
    hits = with_hit_verdicts(get_latest_hits(searches, ["full_title", "url"]))
    # Each query's window partition contains hits from only one response.
    first_passing_sql = (
        f"min(IF(verdict = '{PASSED}', hit_idx, NULL)) OVER (PARTITION BY query)"
    )
    verdicts = first_per_key(
        hits.selectExpr(
            *hit_key, "hit_idx", "verdict", f"hit_idx = {first_passing_sql} AS chosen"
        ),
        hit_key,
        ["hit_idx"],
    )
    labeled_hits = labels.join(verdicts, hit_key, "left").fillna(
        {"verdict": "not_in_response", "chosen": False}
    )
    return labeled_hits.groupBy("verdict", "chosen").agg(
        expr("count(*) AS pairs"),
        expr("count_if(is_match) AS right_pairs"),
        expr("count_if(is_match) / count(*) AS right_share"),
    )


def _attempts_without_text(
    catalog: DataFrame, resolved: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Return each track's attempts without the lyrics column, which none of these reports output."""
    return gather_attempts(
        catalog, resolved.selectExpr("provider", "query", "state", *extra_exprs)
    )


def _with_policy_winners(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns(
        {
            "by_default": winner(CascadePolicy.DEFAULT),
            "by_first_text": winner(CascadePolicy.FIRST_TEXT),
        }
    )
