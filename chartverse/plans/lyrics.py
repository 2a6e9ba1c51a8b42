"""Lyrics job: enrich the full catalog once, then incrementally backfill missing lyrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, expr, lit, when

from chartverse.operators.answers import (
    ParsedResponses,
    parse_all_responses,
    parse_responses_for_queries,
)
from chartverse.operators.backfill import (
    upsert_results,
    get_first_results,
    merge_updates,
    get_track_status,
)
from chartverse.operators.cascade import CascadePolicy, enrich, explode_track_queries
from chartverse.operators.charts import select_dataset
from chartverse.plans.counts import observe_counts, job
from chartverse.schemas import DATASETS, LYRICS_COLUMNS, Responses
from chartverse.scratch import materialize
from chartverse.sources.snapshots import MissingTableError
from chartverse.sources.workspace import Workspace


class BackfillError(RuntimeError):
    """Raised when a strict backfill finds an empty store or recovers no lyrics."""


@job
def update_lyrics(
    workspace: Workspace,
    catalog: DataFrame,
    responses: Responses | ParsedResponses,
    dataset: str | None = None,
    *,
    policy: CascadePolicy = CascadePolicy.DEFAULT,
    insert_new: bool = False,
    start_stores: bool = True,
    strict: bool = False,
) -> dict[str, int]:
    """Update the lyrics store for one dataset, or for all datasets in a single pass.

    A dataset without a store gets a full load, including unmatched tracks, unless ``start_stores`` is False. For an
    existing store, even an empty one, only tracks with missing lyrics are retried, plus newly cataloged tracks if
    ``insert_new`` is set; if there are none, nothing is written. Changes are committed atomically. ``strict`` raises
    ``BackfillError`` if the store is empty or a retry recovers nothing. ``responses`` may be raw or already parsed;
    omit the fallback provider's endpoints from it to disable that provider.
    """
    parsed = responses if isinstance(responses, ParsedResponses) else None
    if dataset is not None:
        catalog = select_dataset(catalog, dataset)

    store = workspace.lyrics
    stored_datasets = [name for name in store.partitions() if dataset in (None, name)]
    if not stored_datasets:
        if not start_stores:
            raise MissingTableError(f"there is no lyrics store to fill at {store.path}")
        results = enrich(catalog, parsed or parse_all_responses(responses), policy)
        enriched, metrics = observe_counts(
            results, written="true", with_text="lyrics IS NOT NULL"
        )
        store.commit_partitions(
            store.stage(enriched, always=[dataset] if dataset else [])
        )
        return metrics.get

    should_insert = lit(insert_new) | (
        lit(start_stores) & ~col("dataset").isin(stored_datasets)
    )
    tracks, target_datasets, status_counts = _get_tracks_to_enrich(
        store.read(*stored_datasets), catalog, should_insert
    )
    if strict and not status_counts["stored"]:
        raise BackfillError(f"the lyrics store at {store.path} is empty")
    if not target_datasets:
        return {
            **status_counts,
            "written": 0,
            "kept": status_counts["stored"],
            "recovered": 0,
            "inserted": 0,
        }

    results = enrich(
        tracks,
        parsed or parse_responses_for_queries(responses, explode_track_queries(tracks)),
        policy,
    )
    merged, metrics = observe_counts(
        upsert_results(store.read(*target_datasets), results),
        written="true",
        recovered="action = 'recovered'",
        inserted="action = 'inserted'",
    )
    staged = store.stage(merged.drop("action"))
    if strict and status_counts["pending"] and not metrics.get["recovered"]:
        raise BackfillError(
            f"none of {status_counts['pending']} pending tracks was recovered"
        )
    store.commit_partitions(staged)
    return {
        **status_counts,
        **metrics.get,
        "kept": status_counts["stored"] - metrics.get["recovered"],
    }


@job
def merge_retries(workspace: Workspace, results: DataFrame) -> dict[str, int]:
    """Merge the results of separate retry runs into the store, ignoring results for unknown tracks."""
    updates, source_metrics = observe_counts(get_first_results(results), updates="true")
    merged = merge_updates(workspace.lyrics.read(), materialize(updates, "updates"))
    merged, merge_metrics = observe_counts(merged, written="true", applied="updated")
    workspace.lyrics.publish(merged.drop("updated"))
    return {
        **merge_metrics.get,
        "ignored": source_metrics.get["updates"] - merge_metrics.get["applied"],
    }


@job
def import_lyrics(workspace: Workspace, stored: DataFrame) -> dict[str, int]:
    """Import external lyrics stores into the workspace unchanged, including empty ones."""
    lyrics, metrics = observe_counts(stored.selectExpr(*LYRICS_COLUMNS), written="true")
    workspace.lyrics.commit_partitions(workspace.lyrics.stage(lyrics, always=DATASETS))
    return metrics.get


def _get_tracks_to_enrich(
    stored: DataFrame, catalog: DataFrame, should_insert: Column
) -> tuple[DataFrame, list[str], dict[str, int]]:
    """Return the tracks to enrich, their datasets and the track counts by status before the update."""
    should_enrich = expr("status = 'pending'") | (
        expr("status = 'not_stored'") & should_insert
    )
    track_status, status_metrics = observe_counts(
        get_track_status(catalog, stored),
        stored="status != 'not_stored'",
        already_filled="status = 'filled'",
        pending="status = 'pending'",
        not_stored="status = 'not_stored'",
    )
    dataset_metrics = Observation()
    track_status = track_status.observe(
        dataset_metrics,
        collect_set(when(should_enrich, col("dataset"))).alias("datasets"),
    )
    tracks = materialize(track_status.filter(should_enrich), "due")
    return tracks, list(dataset_metrics.get["datasets"]), status_metrics.get
