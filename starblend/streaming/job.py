"""A streaming job that writes each micro-batch to a stored table exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starblend.session import overridden
from starblend.sources.scratch import IterationState
from starblend.sources.tables import KeyedTable, StoredTable

# These jobs accept arbitrarily late data, so their state is unbounded and must be kept off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A streaming query copies the session config on startup, so queries must not start concurrently.
_start_lock = threading.Lock()


class StreamJob:
    """Appends a stream to a table, or upserts it if the table is keyed.

    The checkpoint is stored in the table directory, and each table commit records its batch ID.
    If the job stops between the commit and the checkpoint, it skips the replayed batch on restart.

    Args:
        rows: The streaming DataFrame.
        table: The target table.
        transform: Applied to each micro-batch before writing; may use any batch DataFrame API.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: StoredTable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.rows = rows
        self.table = table
        self._finish = transform
        self._batches = IterationState(table.spark, "stream-batch")

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream with the given ``DataStreamWriter.trigger`` options."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._write)
            .option("checkpointLocation", f"{self.table.path}/_progress")
        )
        with _start_lock, overridden(self.table.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table's current snapshot."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Stateful operators commit their state only when the whole batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = (
            self._finish(self._batches.store(batch_df)) if self._finish else batch_df
        )
        commit = (
            self.table.upsert
            if isinstance(self.table, KeyedTable)
            else self.table.append
        )
        commit(output_df, batch_id)
