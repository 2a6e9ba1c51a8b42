"""Versioned Parquet tables that can be overwritten during concurrent reads.

Overwriting a Parquet directory deletes it first, which loses data if the job reads the same directory or
fails midway. Instead, each write goes to a new directory under ``data/`` and becomes visible only once a
manifest under ``versions/`` references it. Earlier versions stay readable. Each table assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, lit, pmod
from pyspark.sql.types import StructType

from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import (
    anti_join,
    first_per_key,
    semi_join,
    replace_by_key,
)
from chartverse.sources.folders import Folder


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written by an upstream job."""


@dataclass(frozen=True)
class Version:
    """Table manifest: the schema, data directories (oldest first) and last committed micro-batch ID."""

    schema: dict
    folders: list[str]
    batch_id: int = -1


class SnapshotTable:
    """A versioned table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._versions.has(_version_file(1))

    def current(self) -> Version:
        """Return the manifest of the latest committed version."""
        version_number = self._last_number()
        if not version_number:
            raise MissingTableError(f"no complete version of the table at {self.path}")
        return Version(**self._versions.read_json(_version_file(version_number)))

    def read(self) -> DataFrame:
        return self._scan(self.current())

    def create(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(Version(schema.jsonValue(), []))
        return self

    def stage(self, rows: DataFrame) -> Version:
        """Write ``rows`` as an uncommitted version, not yet visible to readers."""
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self._data.path}/{folder}")
        return Version(rows.schema.jsonValue(), [folder])

    def commit(self, version: Version) -> None:
        """Commit a staged version, making it visible to readers."""
        self._versions.write_json(
            _version_file(self._last_number() + 1), asdict(version)
        )

    def publish(self, rows: DataFrame) -> Self:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.commit(self.stage(rows))
        return self

    def _last_number(self) -> int:
        """Find the latest version by exponential search.

        Versions are numbered consecutively from 1, and streaming jobs create too many to list.
        """
        version_number, step = 0, 1
        while step:
            if self._versions.has(_version_file(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return version_number

    def _folders(self) -> list[str]:
        return self.current().folders if self.exists() else []

    def _scan(self, version: Version, **options: str) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self._data.path}/{folder}" for folder in version.folders]
        return self.spark.read.schema(schema).options(**options).parquet(*paths)


class PartitionedTable(SnapshotTable):
    """A table partitioned by one column, whose partitions can be overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def partitions(self) -> list[str]:
        return sorted({_partition_value(folder) for folder in self._folders()})

    def read(self, *partitions: str) -> DataFrame:
        """Read the given partitions (all by default). Other partitions are pruned before file listing."""
        version = self.current()
        selected = [
            name
            for name in version.folders
            if not partitions or _partition_value(name) in partitions
        ]
        return self._scan_partitions(replace(version, folders=selected))

    def read_located(self, *partitions: str) -> DataFrame:
        """Read the given partitions with a ``folder_no`` directory index, valid until the next write."""
        version = self.current()
        scans = [
            self._scan_partitions(replace(version, folders=[name])).withColumn(
                "folder_no", lit(index)
            )
            for index, name in enumerate(version.folders)
            if _partition_value(name) in partitions
        ]
        return (
            union_by_name(scans)
            if scans
            else self._scan(replace(version, folders=[])).withColumn(
                "folder_no", lit(0)
            )
        )

    def stage(self, rows: DataFrame, *, always: Iterable[str] = ()) -> Version:
        """Write ``rows`` without committing. Partitions in ``always`` are created even if empty."""
        write_id = uuid.uuid4().hex
        rows.write.partitionBy(self.column).parquet(f"{self._data.path}/{write_id}")
        for value in always:
            self._data.make(f"{write_id}/{self.column}={value}")
        return Version(
            rows.schema.jsonValue(),
            [f"{write_id}/{name}" for name in self._data.names(write_id)],
        )

    def commit_partitions(self, staged: Version) -> None:
        """Atomically overwrite the staged partitions, leaving the others unchanged."""
        overwritten = {_partition_value(folder) for folder in staged.folders}
        retained_folders = [
            folder
            for folder in self._folders()
            if _partition_value(folder) not in overwritten
        ]
        self.commit(replace(staged, folders=retained_folders + staged.folders))

    def clear(self, partition: str) -> None:
        """Truncate a partition, keeping it readable. Its rows remain in earlier versions."""
        folder = f"{uuid.uuid4().hex}/{self.column}={partition}"
        self._data.make(folder)
        self.commit_partitions(replace(self.current(), folders=[folder]))

    def upsert_groups(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        matched_keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys and rewriting only affected directories.

        This keeps each key group in one directory. To skip the directory lookup, pass ``matched_keys``: the stored
        keys that also occur in ``rows``, with their ``folder_no`` from ``read_located``.
        """
        version = self.current()
        if matched_keys is None:
            affected_folders = self._folders_holding(rows.select(*keys).distinct())
        else:
            affected_folders = [
                version.folders[i]
                for i in matched_keys.agg(collect_set("folder_no")).first()[0]
            ]
        affected_df = self._scan_partitions(replace(version, folders=affected_folders))
        staged = self.stage(replace_by_key(affected_df, rows, keys))
        retained_folders = [
            folder for folder in version.folders if folder not in affected_folders
        ]
        self.commit(replace(staged, folders=retained_folders + staged.folders))

    def _folders_holding(self, keys_df: DataFrame) -> list[str]:
        folder_expr = f"url_decode(regexp_extract(input_file_name(), '([^/]+/{self.column}=[^/]+)/[^/]+$'))"
        stored_keys = (
            self.read()
            .selectExpr(*keys_df.columns, f"{folder_expr} AS folder")
            .distinct()
        )
        return (
            semi_join(stored_keys, keys_df, keys_df.columns)
            .selectExpr("collect_set(folder)")
            .first()[0]
        )

    def _scan_partitions(self, version: Version) -> DataFrame:
        """Union one scan per write, since Spark's partition discovery supports only one base path per scan."""
        scans = [
            self._scan(
                replace(version, folders=list(folders)),
                basePath=f"{self._data.path}/{write_id}",
            )
            for write_id, folders in groupby(
                sorted(version.folders), lambda folder: folder.split("/")[0]
            )
        ]
        return union_by_name(scans or [self._scan(version)]).selectExpr(
            *StructType.fromJson(version.schema).names
        )


class AppendTable(SnapshotTable):
    """An append-only table whose writes are idempotent by batch ID.

    Each batch is a directory. At ``max_folders``, the newest directories are compacted before the next commit.
    An older directory is included only once their total size reaches its own, so each row is rewritten a
    logarithmic number of times.
    """

    max_folders = 256

    def last_batch(self) -> int:
        return self.current().batch_id if self.exists() else -1

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless already committed. Without a ``batch_id``, always append and consume no ID."""
        if batch_id is None:
            batch_id = self.last_batch()
        elif batch_id <= self.last_batch():
            return
        staged = self.stage(rows)
        existing_folders = self._folders()
        if len(existing_folders) >= self.max_folders:
            existing_folders = self._compact(self.current())
        self.commit(Version(staged.schema, existing_folders + staged.folders, batch_id))

    def read(self) -> DataFrame:
        return self._combine(self.current())

    def read_last_batch(self) -> DataFrame:
        version = self.current()
        return self._scan(replace(version, folders=version.folders[-1:]))

    def _combine(self, version: Version) -> DataFrame:
        return self._scan(version)

    def _compact(self, version: Version) -> list[str]:
        sizes = [self._data.size(folder) for folder in version.folders]
        num_retained = len(sizes) - 2
        while num_retained > 0 and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
            num_retained -= 1
        compacted = self.stage(
            self._combine(replace(version, folders=version.folders[num_retained:]))
        )
        return version.folders[:num_retained] + compacted.folders


class BucketedTable(AppendTable):
    """An append-only table that supports point lookups on ``key`` without a full scan.

    Each file is sorted by the key's hash bucket, so Parquet statistics can skip the pages of other buckets.
    ``deduplicate`` drops superseded rows from writes and lookup results. Files are partitioned by ``part``, if
    given, so a filter that selects one part skips the files of the others.
    """

    max_folders = 32
    buckets = 4096

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
    ):
        super().__init__(spark, path)
        self.key = key
        self._reduce = deduplicate
        self._part = part
        self._bucket = pmod(F.hash(key), self.buckets)

    def stage(self, rows: DataFrame) -> Version:
        bucketed_df = self._reduce(rows).withColumn("bucket", self._bucket)
        if self._part is None:
            return super().stage(bucketed_df.sortWithinPartitions("bucket"))
        folder = uuid.uuid4().hex
        partitioned_df = bucketed_df.withColumn(
            "part", self._part
        ).sortWithinPartitions("part", "bucket")
        partitioned_df.write.partitionBy("part").parquet(f"{self._data.path}/{folder}")
        return Version(bucketed_df.schema.jsonValue(), [folder])

    def create(self, schema: StructType) -> Self:
        return super().create(StructType(list(schema)).add("bucket", "integer"))

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the single-column DataFrame ``keys``."""
        keys = keys.toDF(self.key).distinct()
        bucket_ids = (
            keys.agg(collect_set(self._bucket)).first()[0] if self._folders() else []
        )
        return self._reduce(semi_join(self.read_buckets(bucket_ids), keys, [self.key]))

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        return (
            self.read()
            .filter(f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
            .drop("bucket")
        )

    def _scan(self, version: Version, **options: str) -> DataFrame:
        return super()._scan(version, recursiveFileLookup="true", **options)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, for streaming upserts.

    An upsert writes only the changed rows, so its cost scales with batch size rather than table size. Readers
    merge these deltas with the base data until they are compacted.
    """

    max_folders = 16

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = keys

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace ``rows``, which must be unique by key."""
        self.append(rows, batch_id)

    def read_unmerged(self) -> DataFrame:
        """Read all stored rows, including superseded ones. Cheaper than ``read`` for key existence checks."""
        return self._scan(self.current())

    def _combine(self, version: Version) -> DataFrame:
        if len(version.folders) < 2:
            return self._scan(version)
        base_df, *deltas = (
            self._scan(replace(version, folders=[folder])) for folder in version.folders
        )
        changes_df = union_by_name(
            df.withColumn("_change", lit(index)) for index, df in enumerate(deltas)
        )
        latest_df = (
            first_per_key(changes_df, self.keys, [desc("_change")])
            if len(deltas) > 1
            else changes_df
        )
        return anti_join(base_df, changes_df, self.keys).unionByName(
            latest_df.drop("_change")
        )


def _version_file(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2])
