"""Ingest chart files and extend the catalog as downloads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartverse.operators.catalog import get_first_seen_tracks
from chartverse.operators.charts import (
    get_valid_lines,
    validate_files,
    build_load_summary,
    rejected_lines,
    select_dataset,
)
from chartverse.operators.keyed import anti_join
from chartverse.plans.catalog import append_new_tracks
from chartverse.schemas import FILE_KEY
from chartverse.scratch import cached
from chartverse.sources.chart_files import skipped_chart_files, watch_chart_files
from chartverse.sources.workspace import Workspace
from chartverse.streaming.runner import Stream


def ingest_arriving_files(
    workspace: Workspace, root: str, max_batch_bytes: int | None = None
) -> Stream:
    """Validate each new file under ``root`` and record its status in ``live_ledger``.

    Valid lines are appended to ``live_charts`` and rejected lines to ``live_quarantine``. Empty and hidden files
    produce no rows in the stream, so each micro-batch checks for them separately.
    """
    file_stream = watch_chart_files(workspace.spark, root, max_batch_bytes)
    validated_stream = validate_files(file_stream)
    charts_table = workspace.appended("live_charts").create(
        get_valid_lines(validated_stream).schema
    )
    quarantine_table = workspace.appended("live_quarantine").create(
        rejected_lines(validated_stream).schema
    )
    ledger_table = workspace.appended("live_ledger").create(
        build_load_summary(validated_stream).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_files(
                skipped_chart_files(workspace.spark, root).unionByName(batch_df)
            )
        ) as validated_df:
            charts_table.append(
                get_valid_lines(validated_df).hint("rebalance"), batch_id
            )
            rejected_df = anti_join(
                rejected_lines(validated_df), quarantine_table.read(), FILE_KEY
            )
            quarantine_table.append(rejected_df.hint("rebalance"), batch_id)
            ledger_table.append(
                anti_join(
                    build_load_summary(validated_df), ledger_table.read(), FILE_KEY
                ),
                batch_id,
            )

    return Stream(file_stream, ledger_table, process_batch)


def extend_catalog(workspace: Workspace, charts: DataFrame) -> Stream:
    """Append previously unseen tracks from the chart stream to the new catalog, excluding baseline tracks.

    ``live_catalog`` records when each track arrived and serves as the deduplication state. Tracks never expire,
    so there is no watermark and tracks from late-arriving files are still added.
    """
    chart_stream = select_dataset(charts, "new")
    baseline_df = workspace.baseline.read()
    first_seen_table = workspace.appended("live_catalog").create(
        get_first_seen_tracks(chart_stream).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_uris = baseline_df.select("uri").unionByName(
            first_seen_table.read().select("uri")
        )
        first_seen_table.append(
            anti_join(get_first_seen_tracks(batch_df), existing_uris, ["uri"]), batch_id
        )
        if not (new_tracks := first_seen_table.read_last_batch()).isEmpty():
            append_new_tracks(
                workspace, new_tracks.selectExpr("*", "'new' AS dataset"), "new"
            )

    return Stream(chart_stream, first_seen_table, process_batch)


def catalog_arriving_files(
    workspace: Workspace, root: str, max_batch_bytes: int | None = None
) -> Stream:
    """Extend the new catalog directly from the raw files arriving under ``root``."""
    file_stream = watch_chart_files(workspace.spark, root, max_batch_bytes)
    return extend_catalog(workspace, get_valid_lines(validate_files(file_stream)))
