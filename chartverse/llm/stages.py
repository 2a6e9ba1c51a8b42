"""Run a resumable pipeline of corpus stages with bounded storage.

Each stage's output is written as Parquet and read by the next. Its scratch tables are deleted when it ends, and its
output when the next stage completes, so a run stores at most two outputs and one stage's scratch data.

Text that has only been filtered still contains secrets and must not be left in storage. Filter stages therefore
checkpoint only a manifest of retained row digests, which a resumed run uses to reselect those rows from the input.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex

from chartverse.llm.frames import unnest_rows, nest_rows, write_table
from chartverse.operators.frames import estimate_size_bytes
from chartverse.operators.keyed import first_per_key, sparse_lookup_join
from chartverse.scratch import (
    ScratchFolder,
    scratch_path,
    scratch_root,
    temporary_scratch,
)
from chartverse.sources.folders import Folder

logger = logging.getLogger(__name__)

# A stage takes the SparkSession, its input DataFrame, the data directory and any options as keyword arguments.
Stage = Callable[..., DataFrame]
Options = Mapping[str, dict[str, str]]


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    filters: Collection[str] = (),
    run_id: str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Run ``docs`` through the named stages and return the materialized output of the last one.

    ``filters`` names the leading stages that leave rows unmodified and keep none, one or all copies of a duplicate.
    With a ``run_id``, each completed stage is checkpointed under ``spark.checkpoint.dir``, and a later call with the
    same id resumes from there. Resuming raises ``ValueError`` if the input files, stages or ``options`` have changed.
    ``options`` maps stage names to keyword arguments.

    A call deletes only directories it created, even on failure. Output reused from an earlier call is preserved.
    """
    spark = docs.sparkSession
    names = [name for name, _ in stages]
    options = options or {}
    filters = list(takewhile(filters.__contains__, names))
    run_log = RunLog(docs, names, run_id, options) if run_id else None
    run_dir, finished = (
        (run_log.path, run_log.finished())
        if run_log
        else (scratch_path(spark, "stages"), [])
    )
    created_dirs: dict[str, ScratchFolder] = {}

    def write_output(name: str, df: DataFrame) -> DataFrame:
        created_dirs[name] = ScratchFolder(spark, run_dir, name)
        return write_table(df, created_dirs[name].path)

    def remove_outputs_except(retained: Collection[str]) -> None:
        for name in created_dirs.keys() - retained:
            created_dirs.pop(name).remove()

    try:
        if finished:
            logger.info("run %s goes on after %s", run_id, last := finished[-1])
            docs = (
                write_output(last, _filter_by_manifest(docs, run_log.saved(last)))
                if last in filters
                else run_log.saved(last)
            )
        for name, stage in stages[len(finished) :]:
            with temporary_scratch(spark):
                docs = write_output(
                    name, stage(spark, docs, data_dir, **options.get(name, {}))
                )
            if run_log and name in filters:
                run_log.save(name, _build_manifest(docs))
            elif run_log:
                run_log.record(name, created_dirs[name].path)
            finished.append(name)
            remove_outputs_except([name])
    except BaseException:
        remove_outputs_except({*finished[-1:]} - {*filters} if run_log else ())
        raise
    return docs


class RunLog:
    """Tracks the checkpoint location of each finished stage. A stage is finished once its marker file exists."""

    def __init__(
        self, docs: DataFrame, stages: list[str], run_id: str, options: Options
    ):
        self._spark = docs.sparkSession
        self._stages = stages
        self.path = f"{scratch_root(self._spark)}/run-{run_id}"
        self._folder = Folder(self._spark, self.path)

        paths_digest = hashlib.sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()
        plan = {
            "stages": stages,
            "files": paths_digest,
            "bytes": estimate_size_bytes(docs),
        }
        if options:
            plan["options"] = dict(options)
        if not self._folder.has("plan.json"):
            self._folder.write_json("plan.json", plan)
        elif self._folder.read_json("plan.json") != plan:
            raise ValueError(
                f"run {run_id!r} began with other stages, options or input files; choose a new id"
            )

    def finished(self) -> list[str]:
        return list(
            takewhile(
                lambda stage: self._folder.has(f"finished-{stage}.json"), self._stages
            )
        )

    def record(self, stage: str, path: str) -> None:
        self._folder.write_json(f"finished-{stage}.json", {"table": path})

    def save(self, stage: str, manifest: DataFrame) -> None:
        folder = ScratchFolder(self._spark, self.path, f"kept-by-{stage}")
        write_table(manifest, folder.path)
        self.record(stage, folder.path)

    def saved(self, stage: str) -> DataFrame:
        return self._spark.read.parquet(
            self._folder.read_json(f"finished-{stage}.json")["table"]
        )


def _row_digest() -> Column:
    row_json = to_json(struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})
    return unhex(sha2(row_json, 256)).alias("digest")


def _build_manifest(filtered_docs: DataFrame) -> DataFrame:
    return (
        filtered_docs.select(_row_digest())
        .groupBy("digest")
        .agg(expr("count(*) > 1 AS repeated"))
    )


def _filter_by_manifest(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the rows listed in ``manifest``, deduplicating all except those marked ``repeated``."""
    rows = nest_rows(docs, _row_digest())
    deduplicated = first_per_key(rows, ["digest"], ["digest"]).join(
        manifest.filter("NOT repeated"), "digest", "left_semi"
    )
    return unnest_rows(
        deduplicated.unionByName(
            sparse_lookup_join(
                rows, manifest.filter("repeated"), ["digest"], "96", "left_semi"
            )
        )
    )
