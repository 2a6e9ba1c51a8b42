"""Catalog job: build an append-only track catalog per dataset from chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartverse.operators.catalog import unique_tracks, with_search_term
from chartverse.operators.charts import select_dataset
from chartverse.operators.keyed import anti_join
from chartverse.plans.counts import observe_counts, job
from chartverse.schemas import DATASETS, TRACK_KEY
from chartverse.scratch import checkpoint
from chartverse.sources.snapshots import MissingTableError
from chartverse.sources.workspace import Workspace


@job
def update_catalog(
    workspace: Workspace, charts: DataFrame, dataset: str
) -> dict[str, int]:
    """Append a dataset's new tracks to its catalog. Existing rows are never updated.

    A run for ``old`` also overwrites the baseline. A run for ``new`` excludes tracks in the baseline to avoid
    fetching their lyrics twice.
    """
    tracks, metrics = observe_counts(
        unique_tracks(select_dataset(charts, dataset)), unique_tracks="true"
    )
    if dataset == "old":
        candidates = workspace.baseline.publish(tracks).read()
    elif workspace.baseline.exists():
        candidates = anti_join(checkpoint(tracks), workspace.baseline.read(), ["uri"])
    else:
        raise MissingTableError(
            f"no baseline in {workspace.root}; build the old catalog before the new one"
        )

    appended_count = append_new_tracks(workspace, candidates, dataset)
    workspace.catalog.create(dataset)
    return {**metrics.get, "appended": appended_count}


@job
def import_catalog(workspace: Workspace, tracks: DataFrame) -> dict[str, int]:
    """Import an external catalog into the workspace and derive its search terms."""
    appended_count = append_new_tracks(workspace, with_search_term(tracks))
    for dataset in DATASETS:
        workspace.catalog.create(dataset)
    return {"appended": appended_count}


def append_new_tracks(
    workspace: Workspace, tracks: DataFrame, dataset: str | None = None
) -> int:
    """Append tracks missing from the catalog and return their count. ``dataset`` limits which catalog is checked.

    Tracks are anti-joined against the catalog itself, so an interrupted run is safe to retry.
    """
    catalog = workspace.catalog
    if catalog.exists(dataset):
        tracks = anti_join(tracks, catalog.read(dataset), TRACK_KEY)
    new_tracks, metrics = observe_counts(tracks, appended="true")
    catalog.append(new_tracks)
    return metrics.get["appended"]
