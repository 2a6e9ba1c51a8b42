"""Queries that plan, send and report on provider requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators.answers import resolve_all_queries, resolve_selected_queries
from chartverse.operators.backfill import diff_snapshots, get_pending_tracks
from chartverse.operators.cascade import explode_track_queries
from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import lookup_join
from chartverse.operators.requests import plan_requests, trace
from chartverse.operators.responses import to_request_schema
from chartverse.plans.fetch import (
    copy_responses,
    fetch_missing,
    publish_rounds,
    publish_worklist,
    read_refetch_effort,
    refetch_lyrics,
    get_stale_cutoff,
)
from chartverse.plans.lyrics import import_lyrics
from chartverse.reports import providers
from chartverse.schemas import LYRICS_COLUMNS, REQUEST_KEY, SEARCH, TRACK_KEY
from chartverse.sources.providers import RateLimit
from chartverse.sources.sending import RecordedProviders
from chartverse.sources.tables import (
    read_attempts,
    read_responses,
    read_table,
    read_tables,
)
from chartverse.sources.workspace import Workspace

# Rate limit per provider, in requests per second, when replaying recorded responses.
RECORDED_RATES = {"primary": 5, "fallback": 2}


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each track's requests in order, and whether each has a landed response."""
    return trace(_planned(spark, data_dir))


def request_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct searches, pages and ids that the cascade needs to fetch next."""
    return publish_worklist(Workspace.scratch(spark), _planned(spark, data_dir)).select(
        *REQUEST_KEY, "tracks"
    )


def retry_worklist(
    spark: SparkSession, data_dir: str, max_age: timedelta = timedelta(days=365)
) -> DataFrame:
    """Plan backfill requests for tracks without lyrics where the response is missing or older than ``max_age``."""
    pending_tracks = get_pending_tracks(
        *read_tables(spark, data_dir, "catalog_tracks", "stored_lyrics")
    )
    responses = read_responses(spark, data_dir)
    request_plan = plan_requests(
        pending_tracks,
        resolve_selected_queries(responses, explode_track_queries(pending_tracks)),
    )
    return publish_worklist(
        Workspace.scratch(spark),
        request_plan,
        get_stale_cutoff(responses[SEARCH], max_age),
    )


def fetch_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the full fetch loop from a cold start, assigning each request to a round."""
    return publish_rounds(Workspace.scratch(spark), request_trace(spark, data_dir))


def request_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests in a full run, before and after deduplication across tracks."""
    return providers.count_requests_by_kind(request_trace(spark, data_dir))


def fetch_and_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the worklist to the recorded providers within their rate limits and return every landed attempt."""
    workspace = Workspace.scratch(spark)
    catalog = read_table(spark, data_dir, "catalog_tracks")
    landing_dir = workspace.path("landed")
    copy_responses(read_responses(spark, data_dir), landing_dir)
    fetch_missing(
        workspace, catalog, landing_dir, _build_recorded_providers(spark, data_dir)
    )
    attempts = union_by_name(
        to_request_schema(
            df.filter("attempt > 0"),
            endpoint,
            "attempt",
            f"{endpoint.payload} AS payload",
            "pause_seconds",
        )
        for endpoint, df in read_attempts(spark, landing_dir).items()
    )
    return attempts.selectExpr(
        *REQUEST_KEY,
        "attempt",
        "status",
        "payload",
        "int(pause_seconds) AS pause_seconds",
    )


def refetch_missing_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch missing lyrics from the recorded providers and merge them into the store."""
    catalog, stored = read_tables(spark, data_dir, "catalog_tracks", "stored_lyrics")
    workspace = Workspace.scratch(spark)
    import_lyrics(workspace, stored)
    refetch_lyrics(
        workspace,
        catalog,
        workspace.path("landed"),
        _build_recorded_providers(spark, data_dir),
    )
    return lookup_join(
        diff_snapshots(stored, workspace.lyrics.read()),
        read_refetch_effort(workspace),
        TRACK_KEY,
    ).selectExpr(
        *LYRICS_COLUMNS,
        "action = 'recovered' AS recovered",
        "zeroifnull(requests) AS requests",
        "zeroifnull(given_up) AS given_up",
    )


def _build_recorded_providers(spark: SparkSession, data_dir: str) -> RecordedProviders:
    """Build the recorded providers, splitting each rate limit across all cores as replay has no connection limit."""
    num_cores = spark.sparkContext.defaultParallelism
    rate_limits = {
        provider: RateLimit(rate, connections=num_cores)
        for provider, rate in RECORDED_RATES.items()
    }
    return RecordedProviders(
        read_table(spark, data_dir, "provider_replies"), rate_limits
    )


def _planned(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_requests(
        read_table(spark, data_dir, "catalog_tracks"),
        resolve_all_queries(read_responses(spark, data_dir)),
    )
