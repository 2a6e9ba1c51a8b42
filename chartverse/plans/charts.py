"""Load downloaded chart files into the chart table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartverse.operators.charts import (
    FILE_LEVEL_LINE_NO,
    get_valid_lines,
    validate_files,
    build_load_summary,
    rejected_lines,
)
from chartverse.operators.keyed import replace_by_key
from chartverse.plans.counts import observe_counts, job
from chartverse.schemas import FILE_KEY, validate_dataset
from chartverse.scratch import materialize
from chartverse.sources.workspace import Workspace


@job
def load_charts(
    workspace: Workspace, files: DataFrame, onto: DataFrame | None = None
) -> dict[str, int]:
    """Upsert files into the chart table. A new version of a loaded file replaces all of its rows.

    Invalid files and lines are quarantined, and a download with no valid lines leaves the table unchanged. New
    files are appended; an earlier load is rewritten only if one of its files is replaced. The commit is atomic,
    so readers never see a mix of versions. ``onto`` rebuilds the table on top of externally loaded rows.
    """
    observed_lines, metrics = observe_counts(
        validate_files(files),
        loaded_rows="reason IS NULL AND line_no > 1",
        rejected_lines="reason IS NOT NULL AND line_no > 1",
        rejected_files=f"line_no = {FILE_LEVEL_LINE_NO}",
    )
    validation_results = materialize(observed_lines, "checked")
    workspace.quarantine.publish(rejected_lines(validation_results))
    workspace.ledger.publish(build_load_summary(validation_results))

    valid_lines = get_valid_lines(validation_results)
    if onto is not None:
        workspace.charts.publish(replace_by_key(onto, valid_lines, FILE_KEY))
    elif workspace.charts.exists():
        workspace.charts.upsert_groups(valid_lines, FILE_KEY)
    else:
        workspace.charts.publish(valid_lines)
    return metrics.get


def read_dataset_charts(workspace: Workspace, dataset: str) -> DataFrame:
    """Read the ``old`` or ``new`` partition of the chart table without scanning the other."""
    return workspace.charts.read(validate_dataset(dataset))
