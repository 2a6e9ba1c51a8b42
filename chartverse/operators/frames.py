"""DataFrame helpers for unions, expensive expressions, repartitioning and broadcasting."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode

MAX_BROADCAST_SETTING = "spark.chartverse.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines a regular column's expression into every filter that references it. The optimiser
    does not inline through a generator, so the value is exploded from a single-element array.
    """
    return df.select("*", explode(array(expr)).alias(name))


def spread(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before its documents are parsed.

    Documents compress so well that a medium-sized table is read by only one or two tasks. A large table already
    has more partitions than cores and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without reading any data. For a scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes for data that grows with the job's input."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, row_bytes_expr: str) -> bool:
    """Return True if the SQL expression ``row_bytes_expr``, summed over ``df``, is below the broadcast limit."""
    return df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[
        0
    ] < get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Add a broadcast hint if ``df`` is below the broadcast limit; otherwise leave it for a shuffle join."""
    return broadcast(df) if fits_broadcast(df, row_bytes_expr) else df
