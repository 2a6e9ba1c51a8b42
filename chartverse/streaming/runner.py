"""Run checkpointed streaming queries with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartverse.session import stream_defaults
from chartverse.sources.snapshots import KeyedTable, SnapshotTable


@dataclass(frozen=True)
class Stream:
    """Passes each micro-batch of ``rows`` to ``handle``, which must be idempotent for replayed batches.

    The checkpoint is stored under ``table``, the stream's main output, to keep it colocated with the data.
    """

    rows: DataFrame
    table: SnapshotTable
    handle: Callable[[DataFrame, int], None]

    @classmethod
    def upserting(cls, aggregation: DataFrame, table: KeyedTable) -> Stream:
        """Keep ``table`` in sync with a streaming aggregation by upserting each micro-batch's changed rows."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_batch():
                table.upsert(batch_df, batch_id)
            else:
                # Force evaluation: Spark commits aggregation state only if the batch is computed, even on replay.
                batch_df.write.format("noop").mode("append").save()

        return cls(aggregation, table.create(aggregation.schema), upsert_batch)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, interval: str) -> StreamingQuery:
        """Start the query in the background, triggering a micro-batch every ``interval``, e.g. ``"5 minutes"``."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self.handle)
            .trigger(**trigger)
        )
        with stream_defaults(self.rows.sparkSession):
            return writer.option(
                "checkpointLocation", f"{self.table.path}/progress"
            ).start()
