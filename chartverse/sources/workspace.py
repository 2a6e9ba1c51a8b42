"""The workspace directory where jobs persist their state."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession

from chartverse.scratch import scratch_path
from chartverse.sources.catalog_csv import CatalogCsv
from chartverse.sources.folders import Folder
from chartverse.sources.snapshots import (
    AppendTable,
    BucketedTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)


class RunLog:
    """Stores one JSON record per completed stage of each run."""

    SCHEMA = "run_id string, stage string, finished_at timestamp, seconds double, counts map<string, bigint>"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def has(self, run_id: str, stage: str) -> bool:
        return self._folder.has(self._name(run_id, stage))

    def counts(self, run_id: str, stage: str) -> dict[str, int]:
        return self._folder.read_json(self._name(run_id, stage))["counts"]

    def add(
        self,
        run_id: str,
        stage: str,
        counts: Mapping[str, int],
        duration_seconds: float,
    ) -> None:
        record = {
            "run_id": run_id,
            "stage": stage,
            "finished_at": datetime.now(UTC).isoformat(),
            "seconds": duration_seconds,
            "counts": dict(counts),
        }
        self._folder.write_json(self._name(run_id, stage), record)

    def read(self) -> DataFrame:
        return self.spark.read.json(self._folder.path, schema=self.SCHEMA)

    @staticmethod
    def _name(run_id: str, stage: str) -> str:
        return f"run-{quote(run_id, safe='')}-{stage}.json"


@dataclass(frozen=True)
class Workspace:
    """Defines the table locations under ``root`` so that downstream jobs can find upstream outputs."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace on shared scratch storage for ad hoc runs."""
        return cls(spark, scratch_path(spark, "workspace"))

    @property
    def charts(self) -> PartitionedTable:
        """Valid chart lines, partitioned by dataset."""
        return self.partitioned("charts", "dataset")

    @property
    def quarantine(self) -> SnapshotTable:
        """Files and lines rejected by the latest load, with their raw text."""
        return self.snapshot("quarantine")

    @property
    def ledger(self) -> SnapshotTable:
        """The ingestion status of each file in the latest load."""
        return self.snapshot("ledger")

    @property
    def baseline(self) -> SnapshotTable:
        """All tracks from the old charts, which are excluded from the new catalog."""
        return self.snapshot("baseline")

    @property
    def catalog(self) -> CatalogCsv:
        return CatalogCsv(self.spark, self.path("catalog"))

    @property
    def lyrics(self) -> PartitionedTable:
        """The lyrics stores: one partition per dataset, one row per track."""
        return self.partitioned("lyrics", "dataset")

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("run_log"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name))

    def partitioned(self, name: str, column: str) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), column)

    def appended(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path(name))

    def keyed(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys)

    def bucketed(
        self,
        name: str,
        key: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
    ) -> BucketedTable:
        return BucketedTable(self.spark, self.path(name), key, deduplicate, part)
