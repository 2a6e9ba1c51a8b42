"""Queries that maintain, inspect and audit the lyrics store and export it with the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators import backfill
from chartverse.operators.catalog import with_search_term
from chartverse.operators.keyed import anti_join, flag_existing_keys
from chartverse.operators.year_end import moving_lyrics, get_tracks_to_archive
from chartverse.plans import exports
from chartverse.plans.catalog import import_catalog
from chartverse.plans.lyrics import import_lyrics, merge_retries, update_lyrics
from chartverse.plans.refresh import refresh
from chartverse.plans.year_end import close_year
from chartverse.reports import coverage, inspection, stores
from chartverse.reports.year_end import history_by_track, with_former_dataset
from chartverse.schemas import CATALOG_COLUMNS, LYRICS_VALUES, TRACK_KEY
from chartverse.sources.tables import (
    read_responses,
    read_table,
    read_tables,
    table_path,
)
from chartverse.sources.workspace import Workspace


def pending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog tracks whose stored lyrics are missing, as input to a backfill."""
    pending = backfill.get_pending_tracks(
        *read_tables(spark, data_dir, "catalog_tracks", "stored_lyrics")
    )
    return with_search_term(pending).select("dataset", *CATALOG_COLUMNS)


def backfill_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry stored tracks with missing lyrics and merge the results into the store."""
    changes = _run_backfill(spark, data_dir, insert_new=False)
    return changes.selectExpr("* EXCEPT (action)", "action = 'recovered' AS recovered")


def backfill_with_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing lyrics and insert the tracks cataloged since the initial run."""
    return _run_backfill(spark, data_dir, insert_new=True)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental refresh: append newly charted tracks, enrich them and retry missing lyrics."""
    charts, catalog, stored = read_tables(
        spark, data_dir, "chart_rows", "catalog_tracks", "stored_lyrics"
    )
    workspace = _create_workspace_with_lyrics(stored)
    import_catalog(workspace, catalog)
    refresh(workspace, charts, read_responses(spark, data_dir))
    new_tracks = anti_join(workspace.catalog.read(), catalog, TRACK_KEY)
    return flag_existing_keys(
        backfill.diff_snapshots(stored, workspace.lyrics.read()),
        new_tracks,
        TRACK_KEY,
        "newly_cataloged",
    )


def close_chart_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new period's charts, catalog and lyrics into the historical dataset and summarize it per track."""
    charts, catalog, stored = read_tables(
        spark, data_dir, "chart_rows", "catalog_tracks", "stored_lyrics"
    )
    workspace = _create_workspace_with_lyrics(stored)
    workspace.charts.publish(charts)
    import_catalog(workspace, catalog)
    close_year(workspace)
    return history_by_track(
        workspace.charts.read("old"),
        workspace.baseline.read(),
        with_former_dataset(
            workspace.catalog.read("old"), get_tracks_to_archive(catalog)
        ),
        with_former_dataset(workspace.lyrics.read("old"), moving_lyrics(stored)),
    )


def first_retry_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first retry result for each track, dropping it if it has no lyrics."""
    return backfill.get_first_results(read_table(spark, data_dir, "retry_results"))


def merge_retry_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of retry results into the store as column-level updates, without inserts or deletes."""
    stored, retry_results = read_tables(
        spark, data_dir, "stored_lyrics", "retry_results"
    )
    workspace = _create_workspace_with_lyrics(stored)
    merge_retries(workspace, retry_results)
    return flag_existing_keys(
        workspace.lyrics.read(),
        backfill.get_first_results(retry_results),
        TRACK_KEY,
        "updated",
    )


def publish_lyrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the store with its rows that have lyrics, then read it while another write is staged but uncommitted."""
    store = _create_workspace_with_lyrics(
        read_table(spark, data_dir, "stored_lyrics")
    ).lyrics
    initial_snapshot = store.read()
    store.publish(backfill.with_text(initial_snapshot))
    store.stage(backfill.filter_missing_lyrics(initial_snapshot))
    return store.read()


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dry-run counts per dataset for a catalog run and a backfill."""
    tables = read_tables(
        spark, data_dir, "chart_rows", "catalog_tracks", "stored_lyrics"
    )
    return stores.dry_run(*tables, read_responses(spark, data_dir))


def backfill_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most streamed tracks per dataset that still lack lyrics."""
    return coverage.backfill_priority(
        *read_tables(spark, data_dir, "chart_rows", "catalog_tracks", "stored_lyrics")
    )


def profile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tables as stored on disk: their shape and each column's type and non-null count."""
    table_names = ("catalog_tracks", "stored_lyrics", "chart_rows")
    return inspection.profile_tables(
        {name: spark.read.parquet(table_path(data_dir, name)) for name in table_names}
    )


def preview_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 rows of each stored catalog and lyrics table."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("catalog_tracks", "stored_lyrics")
    }
    return inspection.preview_tables(tables).selectExpr(
        "table_name", "dataset", "position", "uri", *LYRICS_VALUES
    )


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tracks that are inconsistent across the charts, catalog and lyrics store."""
    return stores.find_integrity_violations(
        *read_tables(spark, data_dir, "chart_rows", "catalog_tracks", "stored_lyrics")
    )


def lyrics_shared_across_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect matches where tracks by different artists have identical lyrics."""
    return stores.texts_shared_across_artists(
        *read_tables(spark, data_dir, "catalog_tracks", "stored_lyrics")
    )


def approx_lyrics_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lyrics length by source to detect sources that return truncated or oversized text."""
    return stores.lyrics_length_stats(read_table(spark, data_dir, "stored_lyrics"))


def export_charts_with_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final dataset: every chart entry joined to its track's stored lyrics."""
    tables = read_tables(spark, data_dir, "chart_rows", "stored_lyrics")
    return exports.export_charts_with_lyrics(Workspace.scratch(spark), *tables).drop(
        "chart_year"
    )


def weekly_lyrics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lyrics coverage of each weekly chart, by entries and by streams."""
    return coverage.weekly_coverage(
        *read_tables(spark, data_dir, "chart_rows", "stored_lyrics")
    )


def artist_lyrics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charted tracks and streams that still lack lyrics for each main artist."""
    return coverage.artist_coverage(
        *read_tables(spark, data_dir, "chart_rows", "stored_lyrics")
    )


def _create_workspace_with_lyrics(stored: DataFrame) -> Workspace:
    workspace = Workspace.scratch(stored.sparkSession)
    import_lyrics(workspace, stored)
    return workspace


def _run_backfill(spark: SparkSession, data_dir: str, *, insert_new: bool) -> DataFrame:
    catalog, stored = read_tables(spark, data_dir, "catalog_tracks", "stored_lyrics")
    workspace = _create_workspace_with_lyrics(stored)
    responses = read_responses(spark, data_dir)
    update_lyrics(
        workspace, catalog, responses, insert_new=insert_new, start_stores=False
    )
    return backfill.diff_snapshots(stored, workspace.lyrics.read())
