"""Ordered window operations for groups that may be too large for one task.

A window assigns each group to one task. Here rows are instead range-partitioned into evenly sized slices,
so a skewed group spans many tasks. Each slice is processed independently and then combined with the
aggregates carried over from earlier slices. Only the first group of a slice can have started in an earlier
one, so the carry-over holds at most one row per shuffle partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import SortOrder, lookup_join
from chartverse.scratch import checkpoint

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows whose partial results can be merged across slices."""

    value: Column
    in_order: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_preceding(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null ``value`` among the preceding rows."""
    return RunningAggregate(
        value,
        in_order=lambda column: last(column, ignorenulls=True),
        of_slice=lambda column, order: max_by(column, when(column.isNotNull(), order)),
        combine=coalesce,
    )


def count_preceding(condition: Column) -> RunningAggregate:
    """Build an aggregate that counts the preceding rows that meet ``condition``."""
    return RunningAggregate(
        condition.cast("bigint"),
        in_order=F.sum,
        of_slice=lambda column, _order: F.sum(column),
        combine=lambda local_count, prior_count: zeroifnull(local_count)
        + zeroifnull(prior_count),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted ascending by the ``order`` columns."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool = False

    def sliced(self) -> Timeline:
        """Range-partition large groups across tasks. Not needed for groups known to be small."""
        partitioned = self.rows.repartitionByRange(*self.keys, *self.order)
        return replace(
            self,
            rows=checkpoint(partitioned.withColumn(_SLICE, spark_partition_id())),
            is_sliced=True,
        )

    def look_back(self, **aggregates: RunningAggregate) -> Timeline:
        """Add one column per aggregate, computed over the preceding rows of each row's group."""
        partition_cols = [*self.keys, _SLICE] if self.is_sliced else self.keys
        window = _preceding_rows_window(partition_cols, self.order)
        if self.is_sliced:
            rows = lookup_join(
                self.rows, broadcast(self._hand_over(aggregates)), partition_cols
            )
        else:
            rows = self.rows.withColumns({name: lit(None) for name in aggregates})
        columns = {
            name: agg.combine(agg.in_order(agg.value).over(window), col(name))
            for name, agg in aggregates.items()
        }
        return replace(self, rows=rows.withColumns(columns))

    def periods(self, values: Sequence[str], count: str) -> DataFrame:
        """Collapse each run of consecutive equal ``values`` into one validity period (SCD Type 2).

        Runs are numbered from 1 in ``version``. ``valid_from`` is the first order column of the run's first
        row and ``valid_to`` is the next run's ``valid_from``. The column ``count`` holds the run's length.
        """
        value, time_col = struct(*values), self.order[0]
        is_run_start = ~value.eqNullSafe(col("_previous"))
        marked = (
            self.look_back(_previous=last_preceding(value))
            .look_back(_opened=count_preceding(is_run_start))
            .rows
        )
        numbered = marked.select(
            *self.keys,
            time_col,
            "_opened",
            value.alias("_value"),
            (col("_opened") + is_run_start.cast("int")).alias("_own"),
        )
        # Copy the first row of each run into the previous run to supply that run's valid_to.
        exploded = numbered.selectExpr(
            "*", "explode(sequence(int(greatest(_opened, 1)), int(_own))) AS version"
        )
        runs = exploded.groupBy(*self.keys, "version").agg(
            expr("first(_value) FILTER (WHERE version = _own) AS _value"),
            expr(f"min({time_col}) FILTER (WHERE version = _own) AS valid_from"),
            expr(f"min({time_col}) FILTER (WHERE version < _own) AS valid_to"),
            expr(f"count_if(version = _own) AS {count}"),
        )
        return runs.selectExpr(
            *self.keys, "version", "_value.*", "valid_from", "valid_to", count
        )

    def _hand_over(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        order = struct(*self.order)
        window = _preceding_rows_window(self.keys, [_SLICE])
        per_slice = self.rows.groupBy(*self.keys, _SLICE).agg(
            *(
                agg.of_slice(agg.value, order).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_over = per_slice.select(
            *self.keys,
            _SLICE,
            F.count("*").over(window).alias("_slices_before"),
            *(
                agg.in_order(col(name)).over(window).alias(name)
                for name, agg in aggregates.items()
            ),
        )
        return carry_over.filter("_slices_before > 0").drop("_slices_before")


def as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    at: Column,
    order: Sequence[str],
    value: str,
) -> DataFrame:
    """As-of join each row to the ``value`` of the latest version of its ``key`` strictly before ``at``.

    ``order`` names the versions' time column and an integer tiebreaker; ``value`` must not be null. Rows and
    versions are unioned into one timeline, which avoids a many-to-many join on the key.
    """
    time_col, tiebreaker_col = order
    probe_rows = rows.select(
        key,
        at.alias("_time"),
        lit(False).alias("_is_version"),
        xxhash64("*").alias("_tie"),
        struct("*").alias("_row"),
    )
    version_rows = versions.selectExpr(
        key,
        f"{time_col} AS _time",
        "true AS _is_version",
        f"{tiebreaker_col} AS _tie",
        value,
    )
    timeline = Timeline(
        union_by_name([probe_rows, version_rows]),
        [key],
        ["_time", "_is_version", "_tie"],
    ).sliced()
    forward_filled = timeline.look_back(_known=last_preceding(col(value))).rows
    return forward_filled.filter("NOT _is_version").selectExpr(
        "_row.*", f"_known AS {value}"
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Number the rows of each key from 1 without gaps. The result's partitions follow that order.

    Each row needs the offset of its key and slice. With few keys the offsets are broadcast to avoid a shuffle.
    """
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    sliced = checkpoint(
        partitioned.selectExpr(
            "*",
            f"spark_partition_id() AS {_SLICE}",
            "monotonically_increasing_id() AS _id",
        )
    )
    sizes = sliced.groupBy(*keys, _SLICE).agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    preceding_count = zeroifnull(
        F.sum("_rows").over(_preceding_rows_window(keys, [_SLICE]))
    )
    offsets = checkpoint(
        sizes.select(
            *keys, _SLICE, (preceding_count + 1 - col("_first_id")).alias("_offset")
        )
    )
    if offsets.count() <= max_broadcast_rows:
        joined = lookup_join(sliced, broadcast(offsets), [*keys, _SLICE])
    else:
        joined = lookup_join(sliced, offsets, [*keys, _SLICE]).orderBy("_id")
    return joined.selectExpr(*rows.columns, f"_id + _offset AS {output_col}")


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
