"""Queries that parse landed provider responses: search hits, song pages and fallback lyrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartverse.functions.markup import Selector
from chartverse.operators import search
from chartverse.operators.answers import resolve_all_queries, with_fallback_error
from chartverse.operators.frames import spread, union_by_name
from chartverse.operators.pages import get_latest_blocks, extract_blocks
from chartverse.operators.responses import to_request_schema, decode_latest_responses
from chartverse.plans import exports
from chartverse.reports import history, matching, providers, recovery
from chartverse.schemas import FALLBACK_ENDPOINTS, PAGE, PRIMARY_ENDPOINTS, SEARCH
from chartverse.sources.tables import read_responses, read_table, read_tables
from chartverse.sources.workspace import Workspace

WEB_SELECTORS = {
    "article": Selector("article"),
    "div.ad": Selector("div", "class", equals="ad"),
}


def compact_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the four response tables to the latest response per request and summarize each response."""
    compacted = exports.compact_responses(
        Workspace.scratch(spark), read_responses(spark, data_dir)
    )
    return union_by_name(
        to_request_schema(
            df, endpoint, f"length({endpoint.payload}) AS payload_length", "fetches"
        )
        for endpoint, df in compacted.items()
    )


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each query's latest response as usable, failed, malformed or empty."""
    return decode_latest_responses(
        read_table(spark, data_dir, SEARCH.table), SEARCH, search.decode_hits
    ).selectExpr(
        "query",
        "response_id",
        "status",
        "outcome",
        "zeroifnull(array_size(hits)) AS hit_count",
    )


def flatten_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested search responses into a typed table of hits."""
    return exports.export_search_hits(
        Workspace.scratch(spark), read_table(spark, data_dir, SEARCH.table)
    )


def hit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hit in the latest search responses with the validation rule that rejects it, if any."""
    hits = search.get_latest_hits(
        read_table(spark, data_dir, SEARCH.table), ["full_title", "url"]
    )
    return search.with_hit_verdicts(hits).drop("response_id", "fetched_at")


def best_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hit that passes all validation rules for each query."""
    return search.best_hits(
        read_table(spark, data_dir, SEARCH.table),
        ["id", "url", "full_title", "artist_names"],
    )


def song_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a directory of every song that any search has returned, with its latest metadata."""
    return exports.export_song_directory(
        Workspace.scratch(spark), read_table(spark, data_dir, SEARCH.table)
    )


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each query's matched song changes from one search to the next."""
    return history.match_history(read_table(spark, data_dir, SEARCH.table))


def guard_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hit validation rules against manual review labels."""
    return matching.guard_accuracy(
        *read_tables(spark, data_dir, SEARCH.table, "match_reviews")
    )


def page_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one text block per lyrics container from the latest version of each song page."""
    return get_latest_blocks(read_table(spark, data_dir, PAGE.table))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest version of each song page and extract its lyrics."""
    return exports.export_page_texts(
        Workspace.scratch(spark), read_table(spark, data_dir, PAGE.table)
    )


def page_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's revision history, showing when lyrics were published, edited or removed."""
    return history.page_text_history(read_table(spark, data_dir, PAGE.table))


def web_page_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles and advertisements from arbitrary web pages, reusing the song page extractor."""
    return extract_blocks(
        spread(read_table(spark, data_dir, "pages").select("page_id", "html")),
        WEB_SELECTORS,
    )


def primary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each query at the primary provider to its best hit and that hit's page text."""
    resolved = resolve_all_queries(
        read_responses(spark, data_dir, PRIMARY_ENDPOINTS),
        ["id", "url", "artist_names"],
    )
    return resolved.selectExpr("query", "state", "hit.*", "lyrics")


def fallback_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each query at the fallback provider to a song id and lyrics, or report the error."""
    resolved = resolve_all_queries(read_responses(spark, data_dir, FALLBACK_ENDPOINTS))
    return with_fallback_error(resolved).selectExpr(
        "query", "target AS song_id", "lyrics", "error_case"
    )


def provider_text_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both providers' lyrics for the same query to validate matches without manual review."""
    return matching.provider_text_similarity(
        resolve_all_queries(read_responses(spark, data_dir), ["url"])
    )


def later_hits_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries where the best hit has no lyrics but a lower-ranked hit's page does."""
    return recovery.later_hits_with_text(
        *read_tables(spark, data_dir, SEARCH.table, PAGE.table)
    )


def provider_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, throttled requests and errors per endpoint and day."""
    return providers.daily_health(read_responses(spark, data_dir))


def approx_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently fetched queries, pages and ids that are candidates for caching."""
    return providers.find_hot_request_keys(read_responses(spark, data_dir))
