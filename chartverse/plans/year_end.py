"""Year-end rollover: archive the ``new`` dataset into ``old`` so that the next period starts empty."""

from __future__ import annotations

import uuid

from chartverse.operators.catalog import unique_tracks
from chartverse.operators.year_end import (
    compute_file_stats,
    get_lines_to_archive,
    moving_lyrics,
    get_tracks_to_archive,
    get_outdated_files,
)
from chartverse.plans.counts import observe_counts, job
from chartverse.schemas import DATASETS, FILE_KEY, TRACK_KEY
from chartverse.scratch import materialize
from chartverse.sources.snapshots import MissingTableError
from chartverse.sources.workspace import Workspace


@job
def close_year(workspace: Workspace, run_id: str | None = None) -> dict[str, int]:
    """Move the charts, catalog and lyrics from ``new`` to ``old`` and rebuild the baseline. Nothing is fetched.

    A chart file in both datasets keeps its new version. A track in both keeps its old catalog row, and its old
    lyrics row unless only the new one has lyrics. Other datasets are unchanged.

    ``new`` is cleared only after ``old`` is fully written, and the merges are idempotent, so an interrupted run
    is safe to retry and rerunning a completed one changes no data. With the same ``run_id``, completed stages
    are skipped and their moved and dropped row counts are read from the run log.
    """
    for table in (workspace.charts, workspace.catalog, workspace.lyrics):
        if not table.exists():
            raise MissingTableError(
                f"there is no table at {table.path}, so there is no year to close"
            )
    run_id = run_id or uuid.uuid4().hex
    run_log = workspace.run_log
    counts = {}
    for stage in (fold_charts, renew_baseline, fold_catalog, fold_lyrics, _open_period):
        if not run_log.has(run_id, stage.__name__):
            report = stage(workspace)
            run_log.add(run_id, stage.__name__, report.counts, report.seconds)
        counts |= run_log.counts(run_id, stage.__name__)
    return counts


@job
def fold_charts(workspace: Workspace) -> dict[str, int]:
    """Upsert the new chart files into ``old``, rewriting only loads with replaced files or duplicate lines."""
    charts = workspace.charts.read(*DATASETS)
    file_stats = materialize(
        compute_file_stats(workspace.charts.read_located(*DATASETS)), "chart-files"
    )
    counts = file_stats.selectExpr(
        "zeroifnull(sum(lines) FILTER (WHERE dataset = 'new')) AS charts_moved",
        "zeroifnull(sum(row_count - IF(replaced, 0, lines))) AS charts_dropped",
    ).first()
    if any(counts):
        workspace.charts.upsert_groups(
            get_lines_to_archive(charts, file_stats),
            FILE_KEY,
            get_outdated_files(file_stats),
        )
    return counts.asDict()


@job
def renew_baseline(workspace: Workspace) -> dict[str, int]:
    """Overwrite the baseline with the distinct tracks in the old charts."""
    tracks, metrics = observe_counts(
        unique_tracks(workspace.charts.read("old")), baseline="true"
    )
    workspace.baseline.publish(tracks)
    return metrics.get


@job
def fold_catalog(workspace: Workspace) -> dict[str, int]:
    """Append the new catalog's tracks to the old catalog, skipping those already present."""
    catalog = workspace.catalog.read()
    source_count = catalog.filter("dataset = 'new'").count()
    tracks_to_archive, metrics = observe_counts(
        get_tracks_to_archive(catalog), moved="true"
    )
    workspace.catalog.append(tracks_to_archive)
    return {
        "catalog_moved": metrics.get["moved"],
        "catalog_dropped": source_count - metrics.get["moved"],
    }


@job
def fold_lyrics(workspace: Workspace) -> dict[str, int]:
    """Merge the new lyrics store into the old one. For a URI in both, the discarded row counts as dropped."""
    store = workspace.lyrics
    pre_merge_lyrics = store.read(*DATASETS)
    observed_lyrics, metrics = observe_counts(
        moving_lyrics(pre_merge_lyrics), moved="true"
    )
    lyrics_to_archive = materialize(observed_lyrics, "moving-lyrics")
    if moved_count := metrics.get["moved"]:
        store.upsert_groups(lyrics_to_archive, TRACK_KEY)
    return {
        "lyrics_moved": moved_count,
        "lyrics_dropped": pre_merge_lyrics.count() - store.read("old").count(),
    }


@job
def _open_period(workspace: Workspace) -> dict[str, int]:
    for table in (workspace.charts, workspace.catalog, workspace.lyrics):
        table.clear("new")
    return {}
