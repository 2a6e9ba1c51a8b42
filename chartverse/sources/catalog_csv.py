"""The track catalog, stored as CSV files with headers in one append-only folder per dataset.

Files are never modified or deleted. Files from a closed period are listed in manifests under ``_retired/`` and are
excluded from reads.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, substring_index

from chartverse.schemas import CATALOG_COLUMNS, validate_dataset
from chartverse.sources.folders import Folder
from chartverse.sources.snapshots import MissingTableError

# UTF-8 with LF endings and quotes escaped by doubling. Null is an empty field and "" an empty string.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size because multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


class CatalogCsv:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._retired = Folder(spark, f"{path}/_retired")

    def exists(self, dataset: str | None = None) -> bool:
        return bool(Folder(self.spark, self._folder(dataset)).names())

    def read(
        self, dataset: str | None = None, *, empty_as_null: bool = False
    ) -> DataFrame:
        """Read the catalog for one or all datasets, failing on a header mismatch or a malformed row.

        Values are returned exactly as written. Set ``empty_as_null`` to read empty strings as null, as
        most other CSV readers do.
        """
        if not self.exists(dataset):
            raise MissingTableError(
                f"no catalog at {self._folder(dataset)}; run the catalog job first"
            )
        # Spark distinguishes "" from an empty field only if nullValue is a sentinel that never occurs in the data.
        null_value = "" if empty_as_null else uuid.uuid4().hex
        df = self.spark.read.options(**CSV_OPTIONS, basePath=self.path).csv(
            self._folder(dataset),
            schema=", ".join(
                f"{name} string" for name in (*CATALOG_COLUMNS, "dataset")
            ),
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=null_value,
        )
        if retired_files := self._retired_files():
            df = df.filter(
                ~substring_index("_metadata.file_path", "/", -2).isin(retired_files)
            )
        return df.selectExpr("dataset", *CATALOG_COLUMNS)

    def append(self, tracks: DataFrame) -> None:
        """Append ``tracks`` to the catalog, partitioned by dataset. Empty input writes no files."""
        _writer(tracks.selectExpr("dataset", *CATALOG_COLUMNS)).partitionBy(
            "dataset"
        ).csv(self.path)

    def create(self, dataset: str) -> None:
        """Create a header-only catalog for ``dataset`` if none exists."""
        if not self.exists(dataset):
            columns = [lit("").alias(name) for name in CATALOG_COLUMNS]
            _writer(self.spark.range(0).select(*columns)).csv(self._folder(dataset))

    def clear(self, dataset: str) -> None:
        """Atomically soft-delete a dataset's files. The catalog stays readable and in-flight reads are unaffected."""
        self.create(dataset)
        files = {
            f"dataset={dataset}/{name}"
            for name in Folder(self.spark, self._folder(dataset)).names()
        }
        if active_files := files - self._retired_files():
            self._retired.write_json(f"{uuid.uuid4().hex}.json", sorted(active_files))

    def _retired_files(self) -> set[str]:
        return {
            file
            for manifest in self._retired.names()
            for file in self._retired.read_json(manifest)
        }

    def _folder(self, dataset: str | None) -> str:
        return (
            self.path
            if dataset is None
            else f"{self.path}/dataset={validate_dataset(dataset)}"
        )


def _writer(df: DataFrame) -> DataFrameWriter:
    committer_options = {
        # With the default attempt ID of 0, the commit would also pick up task output left by a killed run.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    return df.write.mode("append").options(
        **CSV_OPTIONS, **committer_options, maxRecordsPerFile=ROWS_PER_FILE
    )
