"""Queries that enrich the catalog through the provider cascade and analyze the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators.answers import parse_all_responses, resolve_all_queries
from chartverse.operators.cascade import CascadePolicy, run_cascade, try_fallback
from chartverse.operators.search import ALL_FIELDS
from chartverse.plans.lyrics import update_lyrics
from chartverse.plans.refresh import refresh
from chartverse.reports import history, matching
from chartverse.schemas import (
    ENDPOINTS,
    FALLBACK_ENDPOINTS,
    PAGE,
    PRIMARY_ENDPOINTS,
    SEARCH,
    TRACK_KEY,
    Endpoint,
)
from chartverse.sources.tables import read_responses, read_table, read_tables
from chartverse.sources.workspace import Workspace


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the catalog with lyrics and their source using both providers, keeping unmatched tracks."""
    return _run_initial_enrichment(spark, data_dir, ENDPOINTS, CascadePolicy.DEFAULT)


def enrich_catalog_primary_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial lyrics enrichment without the fallback provider."""
    return _run_initial_enrichment(
        spark, data_dir, PRIMARY_ENDPOINTS, CascadePolicy.DEFAULT
    )


def enrich_catalog_first_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial lyrics enrichment, selecting the first source that returns text."""
    return _run_initial_enrichment(spark, data_dir, ENDPOINTS, CascadePolicy.FIRST_TEXT)


def charts_to_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in an empty workspace, building the catalogs and lyrics stores from the charts."""
    workspace = Workspace.scratch(spark)
    refresh(
        workspace,
        read_table(spark, data_dir, "chart_rows"),
        read_responses(spark, data_dir),
    )
    return workspace.lyrics.read()


def source_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade result for each track, with all metadata of the selected hit."""
    parsed_responses = parse_all_responses(read_responses(spark, data_dir), ALL_FIELDS)
    return run_cascade(
        read_table(spark, data_dir, "catalog_tracks"), parsed_responses
    ).selectExpr(
        *TRACK_KEY,
        "search_term",
        "lyrics_source",
        "lyrics",
        "requires_callback",
        "hit.*",
    )


def track_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each track at the primary provider by both full search term and title only."""
    return matching.primary_attempts(
        *_load_catalog_and_resolved_queries(spark, data_dir, PRIMARY_ENDPOINTS)
    )


def fallback_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each track at the fallback provider by full search term, then by title only."""
    return try_fallback(
        *_load_catalog_and_resolved_queries(spark, data_dir, FALLBACK_ENDPOINTS)
    )


def unresolved_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search terms that no provider matched and that need a later callback."""
    return matching.unresolved_terms(
        *_load_catalog_and_resolved_queries(spark, data_dir)
    )


def cascade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks by outcome at each source, including how many get lyrics under each policy."""
    return matching.outcome_counts_by_source(
        *_load_catalog_and_resolved_queries(spark, data_dir)
    )


def cascade_policy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks whose lyrics would change under the ``FIRST_TEXT`` cascade policy."""
    return matching.policy_differences(
        *_load_catalog_and_resolved_queries(spark, data_dir)
    )


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tracks whose selected hit credits a different artist, a common error in title-only searches."""
    return matching.suspect_matches(
        *_load_catalog_and_resolved_queries(spark, data_dir)
    )


def lyrics_known_at_chart_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charting track's point-in-time lyrics status from responses fetched by the end of the chart week."""
    return history.lyrics_known_by_week(
        *read_tables(spark, data_dir, "chart_rows", SEARCH.table, PAGE.table)
    )


def _run_initial_enrichment(
    spark: SparkSession,
    data_dir: str,
    endpoints: tuple[Endpoint, ...],
    policy: CascadePolicy,
) -> DataFrame:
    workspace = Workspace.scratch(spark)
    catalog = read_table(spark, data_dir, "catalog_tracks")
    update_lyrics(
        workspace, catalog, read_responses(spark, data_dir, endpoints), policy=policy
    )
    return workspace.lyrics.read()


def _load_catalog_and_resolved_queries(
    spark: SparkSession, data_dir: str, endpoints: tuple[Endpoint, ...] = ENDPOINTS
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "catalog_tracks"),
        resolve_all_queries(read_responses(spark, data_dir, endpoints)),
    )
