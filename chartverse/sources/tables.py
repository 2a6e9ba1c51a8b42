"""Batch and streaming readers for the input tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from chartverse.schemas import ENDPOINTS, TABLE_SCHEMAS, Endpoint, Responses
from chartverse.sources.folders import Folder

ATTEMPT_COLUMNS = "attempt int, pause_seconds double"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_responses(
    spark: SparkSession, data_dir: str, endpoints: Iterable[Endpoint] = ENDPOINTS
) -> Responses:
    """Read the landed responses for ``endpoints``. Providers whose endpoints are omitted are skipped."""
    return {
        endpoint: read_table(spark, data_dir, endpoint.table) for endpoint in endpoints
    }


def read_landed(
    spark: SparkSession, data_dir: str, endpoints: Iterable[Endpoint] = ENDPOINTS
) -> Responses:
    """Read the responses fetched into ``data_dir`` so far, treating missing tables as empty."""
    return {
        endpoint: _read_or_empty(spark, data_dir, endpoint.table, endpoint.schema)
        for endpoint in endpoints
    }


def read_attempts(
    spark: SparkSession, data_dir: str, endpoints: Iterable[Endpoint] = ENDPOINTS
) -> Responses:
    """Like ``read_landed``, plus ``attempt`` and ``pause_seconds`` (null for externally ingested responses)."""
    return {
        endpoint: _read_or_empty(
            spark, data_dir, endpoint.table, f"{endpoint.schema}, {ATTEMPT_COLUMNS}"
        )
        for endpoint in endpoints
    }


def watch_files(
    spark: SparkSession, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a recursive file stream reader. Files beyond ``max_batch_bytes`` are deferred to a later batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def watch_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files in its subdirectories."""
    return (
        watch_files(spark, max_batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def watch_responses(
    spark: SparkSession,
    data_dir: str,
    endpoints: Iterable[Endpoint] = ENDPOINTS,
    max_batch_bytes: int | None = None,
) -> Responses:
    return {
        endpoint: watch_table(spark, data_dir, endpoint.table, max_batch_bytes)
        for endpoint in endpoints
    }


def _read_or_empty(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    if Folder(spark, data_dir).has(table_path(".", name)):
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    return spark.createDataFrame([], schema).limit(0)
