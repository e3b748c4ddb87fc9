"""Two strategies for delivering factor vectors to the ALS blocks that need them.

Both are context managers that release their resources on exit. ``pin`` caches the materialized
blocks of one side, ``send`` publishes messages, and ``meet`` returns one partition per block,
containing the block and the messages for its inbox. See ``block_solver`` for these terms.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.functions.block_solver import MESSAGE_SCHEMA, addresses_for_inbox
from starblend.sources.scratch import Scratch

# A block sends one message per subset of the inboxes in a group, so this must stay small.
MAX_GROUP_WIDTH = 6

# Sends between checkpoints. Bounds shuffle file growth and recomputation after executor loss.
_CHECKPOINT_INTERVAL = 6
# Messages are already compressed. One row group per message lets readers skip other addresses.
_MESSAGE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "1",
}


def group_width(blocks: int, inboxes: int) -> int:
    """Return the number of inboxes that can read the same message."""
    return min(inboxes, MAX_GROUP_WIDTH) if inboxes < blocks else 1


class ShuffleDelivery(ExitStack):
    """Shuffle a separate copy of a vector to each block's own inbox. Uses the fewest Spark jobs."""

    def __init__(self, spark: SparkSession, blocks: int):
        super().__init__()
        self._spark = spark
        self._blocks = blocks
        self._sent = 0
        self._progress = self.enter_context(Scratch(spark))
        self._shuffles = self.enter_context(ExitStack())

    def pin(self, blocks_df: DataFrame) -> RDD:
        """Partition the blocks by inbox and cache them. Lost blocks are reread."""
        block_rdd = self._by_inbox(blocks_df.rdd).persist(StorageLevel.DISK_ONLY)
        self.callback(
            lambda: block_rdd.unpersist().cleanShuffleDependencies(blocking=True)
        )
        return block_rdd

    def send(self, messages: RDD, last: bool = False) -> RDD:
        """Shuffle messages to their inboxes. With ``last``, the previous messages stay readable."""
        self._sent += 1
        if self._sent % _CHECKPOINT_INTERVAL == 0 and not last:
            messages_df = self._spark.createDataFrame(messages, MESSAGE_SCHEMA)
            stored = self._progress.store(messages_df, "factor-messages")
            self._progress.release(keep=1)
            self._shuffles.close()
            messages = stored.rdd
        shuffled = self._by_inbox(messages)
        self._shuffles.callback(shuffled.cleanShuffleDependencies, blocking=True)
        return shuffled

    def meet(self, block_rdd: RDD, messages: RDD) -> RDD:
        """Co-locate blocks and messages. A union of co-partitioned RDDs appends per partition."""
        return block_rdd.union(messages).values()

    def _by_inbox(self, rdd: RDD) -> RDD:
        return rdd.map(lambda row: (row[0], tuple(row))).partitionBy(self._blocks, int)


class TableDelivery(ExitStack):
    """Write each vector once per inbox group to a table that the receiving blocks scan.

    No shuffle is needed. Every step is materialized, so no extra checkpoints are needed either.
    """

    def __init__(self, spark: SparkSession, blocks: int, inboxes: int):
        super().__init__()
        self._spark, self._blocks = spark, blocks
        width = group_width(blocks, inboxes)
        self._addresses = [
            addresses_for_inbox(inbox, width) for inbox in range(inboxes)
        ]
        self._progress = self.enter_context(Scratch(spark))

    def pin(self, blocks_df: DataFrame) -> list[RDD]:
        """Cache each block as its own RDD. Lost blocks are reread."""
        rdds = [
            blocks_df.where(F.col("block") == i).coalesce(1).rdd
            for i in range(self._blocks)
        ]
        for block in rdds:
            self.callback(block.persist(StorageLevel.DISK_ONLY).unpersist)
        return rdds

    def send(self, messages: RDD, last: bool = False) -> list[RDD]:
        """Write messages to a table. With ``last``, the previous messages stay readable."""
        messages_df = self._spark.createDataFrame(messages, MESSAGE_SCHEMA)
        stored = self._progress.store(
            messages_df, "factor-messages", _MESSAGE_WRITE_OPTIONS
        )
        self._progress.release(keep=2 if last else 1)
        return [
            stored.where(F.col("address").isin(addresses)).rdd
            for addresses in self._addresses
        ]

    def meet(self, block_rdds: list[RDD], inbox_rdds: list[RDD]) -> RDD:
        """Co-locate each block with a scan of its inbox in a single partition."""
        rdds = [
            block.union(inbox_rdds[i % len(inbox_rdds)]).coalesce(1)
            for i, block in enumerate(block_rdds)
        ]
        return self._spark.sparkContext.union(rdds)
