"""Resumable end-to-end pipeline from charts to lyrics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from chartverse.operators.cascade import CascadePolicy
from chartverse.plans.catalog import update_catalog
from chartverse.plans.counts import Report
from chartverse.plans.lyrics import update_lyrics
from chartverse.schemas import Responses
from chartverse.sources.workspace import Workspace


def refresh(
    workspace: Workspace,
    charts: DataFrame,
    responses: Responses,
    *,
    run_id: str | None = None,
    policy: CascadePolicy = CascadePolicy.DEFAULT,
) -> dict[str, Report]:
    """Update the old catalog, the new catalog and the lyrics stores, in that order.

    Handles both the initial load and weekly runs. Each stage reads the previous stage's output, and a failure
    aborts the remaining stages. Rerunning with the same ``run_id`` skips stages recorded in the run log.
    A stage that wrote its output but was not logged runs again, which is safe because stages are idempotent.
    """
    run_id = run_id or uuid.uuid4().hex
    stages = {
        "old_catalog": lambda: update_catalog(workspace, charts, "old"),
        "new_catalog": lambda: update_catalog(workspace, charts, "new"),
        "lyrics": lambda: update_lyrics(
            workspace,
            workspace.catalog.read(),
            responses,
            policy=policy,
            insert_new=True,
        ),
    }
    reports = {}
    for stage, run_stage in stages.items():
        if not workspace.run_log.has(run_id, stage):
            reports[stage] = report = run_stage()
            workspace.run_log.add(run_id, stage, report.counts, report.seconds)
    return reports
