"""Replay the archived tables through each streaming query and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators.catalog import unique_tracks
from chartverse.operators.charts import select_dataset
from chartverse.schemas import ENDPOINTS, PAGE, SEARCH, Endpoint, Responses
from chartverse.sources.tables import read_table, watch_responses, watch_table
from chartverse.sources.workspace import Workspace
from chartverse.streaming import charts, lyrics, monitoring
from chartverse.streaming.replay import Replay


def stream_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load chart files as they arrive, and return the load ledger."""
    workspace = Workspace.scratch(spark)
    replay = Replay.of_chart_files(
        workspace, read_table(spark, data_dir, "chart_files")
    )
    return replay.through(charts.ingest_arriving_files(workspace, replay.inbox))


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen tracks to the catalog as new charts arrive, leaving existing rows unchanged."""
    workspace = Workspace.scratch(spark)
    chart_rows = read_table(spark, data_dir, "chart_rows")
    workspace.baseline.publish(unique_tracks(select_dataset(chart_rows, "old")))
    replay = Replay.of_tables(
        workspace, {"chart_rows": select_dataset(chart_rows, "new")}
    )
    return replay.through(
        charts.extend_catalog(workspace, watch_table(spark, replay.inbox, "chart_rows"))
    )


def stream_best_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the best hit for each query as search responses arrive."""
    workspace, replay, response_streams = _replay_responses(spark, data_dir, SEARCH)
    return replay.through(lyrics.track_best_hits(workspace, response_streams[SEARCH]))


def stream_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lyrics from pages as they arrive, keeping the latest valid lyrics even if a later fetch fails."""
    workspace, replay, response_streams = _replay_responses(spark, data_dir, PAGE)
    return replay.through(lyrics.track_page_texts(workspace, response_streams[PAGE]))


def stream_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the enriched catalog as responses arrive from both providers."""
    workspace, replay, response_streams = _replay_responses(spark, data_dir, *ENDPOINTS)
    catalog = read_table(spark, data_dir, "catalog_tracks")
    return replay.through(
        lyrics.enrich_incrementally(workspace, catalog, response_streams)
    )


def stream_retry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each stored track's missing lyrics from the first non-empty retry result to arrive."""
    workspace = Workspace.scratch(spark)
    tables = {"retry_results": read_table(spark, data_dir, "retry_results")}
    replay = Replay.of_tables(workspace, tables, order="result_id")
    stored_lyrics = read_table(spark, data_dir, "stored_lyrics")
    retry_stream = watch_table(spark, replay.inbox, "retry_results")
    return replay.through(
        lyrics.fill_from_retries(workspace, stored_lyrics, retry_stream)
    )


def stream_provider_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and unusable searches in hourly windows, reporting late arrivals separately."""
    workspace, replay, response_streams = _replay_responses(spark, data_dir, SEARCH)
    return replay.through(
        monitoring.count_search_outcomes(workspace, response_streams[SEARCH])
    )


def stream_throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each endpoint's rate-limited responses into throttling episodes."""
    workspace, replay, response_streams = _replay_responses(spark, data_dir, *ENDPOINTS)
    return replay.through(monitoring.track_throttling(workspace, response_streams))


def stream_search_to_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search to its subsequent page fetch, keeping searches whose page was not fetched in time."""
    workspace, replay, response_streams = _replay_responses(
        spark, data_dir, SEARCH, PAGE
    )
    return replay.through(
        monitoring.pair_searches_with_pages(
            workspace, response_streams[SEARCH], response_streams[PAGE]
        )
    )


def _replay_responses(
    spark: SparkSession, data_dir: str, *endpoints: Endpoint
) -> tuple[Workspace, Replay, Responses]:
    workspace = Workspace.scratch(spark)
    tables = {
        endpoint.table: read_table(spark, data_dir, endpoint.table)
        for endpoint in endpoints
    }
    replay = Replay.of_tables(workspace, tables)
    return workspace, replay, watch_responses(spark, replay.inbox, endpoints)
