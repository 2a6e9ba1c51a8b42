"""Replay archived tables through a stream to backfill its output tables.

Rows are split, unmodified, into a few batches (deliveries). The stream runs once per delivery and resumes
from its checkpoint each time, as a scheduled job would.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from chartverse.operators.frames import union_by_name
from chartverse.sources.chart_files import unpack_chart_files
from chartverse.sources.folders import Folder
from chartverse.sources.tables import table_path
from chartverse.sources.workspace import Workspace
from chartverse.streaming.runner import Stream

DELIVERIES = 3
BY_ARRIVAL = "unix_micros(landed_at)"


@dataclass(frozen=True)
class Replay:
    """Deliveries staged under ``root``. Each maps its staging directories to target paths in the inbox."""

    root: Folder
    deliveries: list[dict[str, str]]

    @classmethod
    def of_tables(
        cls,
        workspace: Workspace,
        tables: Mapping[str, DataFrame],
        order: str = BY_ARRIVAL,
        num_deliveries: int = DELIVERIES,
    ) -> Replay:
        """Stage input tables as Parquet, split by the integer expression ``order``. Ties share a delivery."""
        root = Folder(workspace.spark, workspace.path("replay"))
        combined_df = union_by_name(
            table.withColumn("name", lit(name)) for name, table in tables.items()
        )
        _assign_deliveries(combined_df, order, num_deliveries).write.partitionBy(
            "delivery", "name"
        ).parquet(f"{root.path}/held")
        for name in tables:
            root.make(table_path("inbox", name))

        def get_inbox_path(delivery: str, partition: str) -> str:
            return f"{table_path('inbox', partition.removeprefix('name='))}/{delivery.removeprefix('delivery=')}"

        deliveries = [
            {
                f"held/{delivery}/{partition}": get_inbox_path(delivery, partition)
                for partition in root.names(f"held/{delivery}")
            }
            for delivery in root.names("held")
        ]
        return cls(root, deliveries)

    @classmethod
    def of_chart_files(
        cls, workspace: Workspace, files: DataFrame, num_deliveries: int = DELIVERIES
    ) -> Replay:
        """Stage a ``chart_files`` table as raw files in dataset directories, for replay in arrival order."""
        root = Folder(workspace.spark, workspace.path("replay"))
        unpack_chart_files(
            _assign_deliveries(files, BY_ARRIVAL, num_deliveries),
            f"{root.path}/held",
            "delivery",
        )
        root.make("inbox")
        return cls(
            root,
            [
                {f"held/{delivery}": f"inbox/{delivery}"}
                for delivery in root.names("held")
            ],
        )

    @property
    def inbox(self) -> str:
        """The source directory for the stream."""
        return f"{self.root.path}/inbox"

    def through(self, stream: Stream) -> DataFrame:
        """Replay all deliveries through ``stream`` and return its final output table."""
        for delivery in self.deliveries:
            for source, target in delivery.items():
                self.root.move(source, target)
            stream.catch_up()
        return stream.table.read()


def _assign_deliveries(df: DataFrame, order: str, num_deliveries: int) -> DataFrame:
    """Bucket rows by quantiles of ``order``, zero-padding the ``delivery`` labels so they sort in that order."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    boundaries = (
        df.agg(percentile_approx(expr(order), quantiles, 1000)).first()[0] or []
    )
    index_expr = " + ".join(
        ["0", *(f"int({order} > {boundary})" for boundary in boundaries)]
    )
    return df.withColumn("delivery", expr(f"format_string('%06d', {index_expr})"))
