"""Apply batch functions to text in bounded memory, and materialise intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import DataType

from chartverse.llm.arrays import run_offsets, slices_by_weight
from chartverse.scratch import scratch_path
from chartverse.session import lend_defaults, set_missing_settings

# Vectorised code needs tens of bytes of working memory per byte of text.
BATCH_BYTES = 4 << 20

# The driver tracks every pair of tasks in a shuffle, so cap the task count and let each task process more data.
MAX_TASKS = 100_000


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 of ``sanitized_text``, used as a join key in place of the full text."""
    return unhex(sha2(sanitized_text(), 256))


def limit_batch_bytes(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already configures a size."""
    set_missing_settings(
        rows.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    return rows


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Slice a batch by byte size without splitting any individual text.

    Workers are reused across tasks, so unused memory in the Arrow pool is released after each slice.
    """
    for batch_slice in slices_by_weight(pc.binary_length(texts).to_numpy(), max_bytes):
        yield batch_slice
        pa.default_memory_pool().release_unused()


def with_batch_column(
    docs_df: DataFrame,
    name: str,
    data_type: DataType | str,
    func: Callable[..., pa.Array],
    *extra_cols: Column | str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add a column computed by applying ``func`` to batches of sanitised text and ``extra_cols``."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [
                func(*(column[batch_slice] for column in columns))
                for batch_slice in slices
            ]
        )

    return limit_batch_bytes(docs_df).withColumn(
        name, arrow_udf(apply_in_slices, data_type)(sanitized_text(), *extra_cols)
    )


def map_texts(
    docs_df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Sanitise the ``text`` column, apply ``func`` to batches of rows and return its output rows."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_slices(batch["text"]):
                yield from func(batch[batch_slice]).to_batches()

    return (
        limit_batch_bytes(docs_df)
        .withColumn("text", sanitized_text())
        .mapInArrow(apply_in_slices, schema)
    )


def partition_groups(
    rows: DataFrame, keys: Sequence[str], num_groups: int, groups_per_task: int
) -> GroupedData:
    """Repartition and group by ``keys``, sizing partitions by group count. Adaptive execution would use byte size."""
    return rows.repartition(
        min(num_groups // groups_per_task + 1, MAX_TASKS), *keys
    ).groupBy(*keys)


def map_groups(
    groups: GroupedData, func: Callable[..., pa.Table], schema: str, **options: object
) -> DataFrame:
    """Apply ``func`` to each group, passing ``options`` as keyword arguments. Groups must be of bounded size."""

    def apply_with_options(group: pa.Table) -> pa.Table:
        return func(group, **options)

    return groups.applyInArrow(apply_with_options, schema)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_groups`` for many small integer-keyed groups: ``func`` receives several groups and their offsets."""

    def apply_to_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            offsets = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
            pending_batches = table[offsets[-1] :].to_batches()
            if offsets[-1]:
                yield from func(table[: offsets[-1]], offsets).to_batches()
        if pending_batches:
            last_group = pa.Table.from_batches(pending_batches)
            yield from func(last_group, np.array([0, len(last_group)])).to_batches()

    return (
        limit_batch_bytes(rows)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_complete_groups, schema)
    )


def compute_histogram(
    rows: DataFrame, assign_bins: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count the bin indices returned by ``assign_bins`` over all rows. Each task emits at most one row per bin."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            np.add.at(counts, assign_bins(batch), 1)
        nonempty_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonempty_bins, "n": counts[nonempty_bins]})

    partial_counts_df = limit_batch_bytes(rows).mapInArrow(
        count_partition, "cell long, n long"
    )
    bin_counts = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    histogram = np.zeros(num_bins, np.int64)
    histogram[bin_counts["cell"].to_numpy()] = bin_counts["n"].to_numpy()
    return histogram


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` on shared scratch storage so that they survive executor loss."""
    return write_table(rows, scratch_path(rows.sparkSession, label))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory, clean up upstream shuffle files and read the result back."""
    defaults = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with lend_defaults(rows.sparkSession, defaults):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def nest_rows(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``keys`` to avoid column name collisions in joins."""
    return rows.select(*keys, struct("*").alias("row"))


def unnest_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the struct created by ``nest_rows``, adding or replacing the columns in ``new_cols``."""
    row = col("row")
    for name, value in new_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
