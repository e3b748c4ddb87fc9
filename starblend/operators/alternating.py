"""Non-negative alternating least squares (ALS) that handles skewed rows and columns.

Each side of the matrix is partitioned into blocks once and cached. A half-iteration exchanges only
factor vectors: each block receives the vectors it needs from the other side, solves for its own
and sends them on. A row or column with too many entries is split across several blocks. Those
blocks emit partial sums, which each receiver aggregates before solving, so the result matches
standard ALS regardless of the number of blocks.

The block count is no higher than parallelism and memory require. When it saves enough writes,
several blocks share an inbox (a partition of incoming messages), and each vector is written once
per group of inboxes; see ``delivery``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.block_solver import (
    MESSAGE_SCHEMA,
    encode_address,
    first_messages,
    pack_block,
    read_vectors,
    solve_block,
)
from starblend.operators.delivery import ShuffleDelivery, TableDelivery, group_width
from starblend.operators.layout import create_small_df
from starblend.settings import FactorSettings
from starblend.sources.scratch import COMPRESSION_CODEC, Scratch, materialize

LEFT, RIGHT = "left", "right"
# Below the minimum, scheduling a block costs more than solving it. The maximum bounds memory use.
MIN_BLOCK_ENTRIES = 100_000
MAX_BLOCK_ENTRIES = 2_000_000
# Limits read amplification: a block reads the messages of at most this many blocks.
MAX_BLOCKS_PER_PARTITION = 6

# Returns the DataFrame checkpointed under a key, computing and saving it if there is none.
Checkpoint = Callable[[object, Callable[[], DataFrame]], DataFrame]

_ITERATIONS_PER_CHECKPOINT = 10
_COMPRESSION_OPTIONS = {"compression": COMPRESSION_CODEC}
_VECTOR_SCHEMA = "index int, factors array<double>, side string"


def factorize(
    observations: DataFrame,
    settings: FactorSettings,
    blocks: int | None = None,
    init_factors: DataFrame | None = None,
    checkpoint: Checkpoint | None = None,
) -> DataFrame:
    """Fit ``factors`` for every ``index`` of each ``side``, solving the left side first.

    Args:
        observations: Rows with integer indexes ``left`` and ``right`` and a ``value``. A pair may
            appear more than once.
        blocks: Number of blocks per side. Defaults to at least two, and enough to use the cluster
            and bound the block size.
        init_factors: One ``start`` vector per ``right`` index. Defaults to the ``start`` column of
            the observations, which costs one shuffled vector per observation.
        checkpoint: Saves progress so an interrupted fit can resume. Must be specific to this fit.
    """
    spark = observations.sparkSession
    if init_factors is None:
        init_factors = observations.groupBy(RIGHT).agg(F.first("start").alias("start"))
    with Scratch(spark) as scratch:
        entries = observations.groupBy(LEFT, RIGHT).agg(
            F.count("*").alias("count"), F.sum("value").alias("total")
        )
        entries = scratch.store(entries, "matrix-entries", _COMPRESSION_OPTIONS)
        num_entries = entries.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_entries // MIN_BLOCK_ENTRIES
        )
        blocks = blocks or max(
            2, parallelism, math.ceil(num_entries / MAX_BLOCK_ENTRIES)
        )
        assigned = _assign_blocks(
            entries, blocks, piece=num_entries // (2 * blocks) + 1
        )
        inboxes = _inbox_count(assigned, blocks)
        width = group_width(blocks, inboxes)

        routed = (
            _build_routing_table(assigned, inboxes, width)
            .join(init_factors, RIGHT)
            .select("address", RIGHT, "start")
        )
        messages = routed.toDF("address", "partner", "start").mapInArrow(
            first_messages, MESSAGE_SCHEMA
        )
        packed = (
            _pack_blocks(assigned, side, inboxes, width) for side in (LEFT, RIGHT)
        )
        sides = (scratch.store(side, "blocks", _COMPRESSION_OPTIONS) for side in packed)
        return _iterate(*sides, messages.rdd, settings, blocks, inboxes, checkpoint)


def _iterate(
    left: DataFrame,
    right: DataFrame,
    messages: RDD,
    settings: FactorSettings,
    blocks: int,
    inboxes: int,
    checkpoint: Checkpoint | None,
) -> DataFrame:
    """Run ALS by passing messages between both sides' blocks, and materialize the final factors.

    The loop uses RDDs, which let several tasks read the same rows and allow explicit cleanup of
    shuffle files.
    """
    spark = left.sparkSession
    rank = settings.rank
    reg_param = settings.reg_param
    width = group_width(blocks, inboxes)
    shared = inboxes < blocks
    delivery = (
        TableDelivery(spark, blocks, inboxes)
        if shared
        else ShuffleDelivery(spark, blocks)
    )

    def solve_side(inputs: RDD, last: bool = False) -> RDD:
        def solve_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            buffered = []
            receivers = blocks if last else inboxes
            for row in rows:
                # A block row has two fields and usually precedes its messages.
                # An empty block has no row.
                if len(row) == 2:
                    received = chain(buffered, rows)
                    yield from solve_block(
                        row, received, rank, reg_param, receivers, width, last
                    )
                else:
                    buffered.append(row)

        return inputs.mapPartitions(solve_partition)

    def compute_factors(side_name: str, inputs: RDD) -> DataFrame:
        def decode(received: pa.Table) -> pa.Table:
            return read_vectors(received, rank, reg_param, side_name)

        solved = spark.createDataFrame(solve_side(inputs, last=True), MESSAGE_SCHEMA)
        return (
            solved.repartition(blocks, "address")
            .groupBy("address")
            .applyInArrow(decode, _VECTOR_SCHEMA)
        )

    with delivery:
        left, right = delivery.pin(left), delivery.pin(right)

        def run_iterations(messages: RDD, iterations: int) -> RDD:
            for side in (left, right) * iterations:
                messages = solve_side(delivery.meet(side, delivery.send(messages)))
            return messages

        def compute_messages_df(messages: RDD, iterations: int) -> DataFrame:
            return spark.createDataFrame(
                run_iterations(messages, iterations), MESSAGE_SCHEMA
            )

        for completed in range(0, settings.max_iter - 1, _ITERATIONS_PER_CHECKPOINT):
            num_iters = min(
                _ITERATIONS_PER_CHECKPOINT, settings.max_iter - 1 - completed
            )
            if checkpoint:
                # Message addresses are only valid for the same block and inbox layout.
                key = (completed + num_iters, blocks, inboxes, width)
                messages = checkpoint(
                    key, partial(compute_messages_df, messages, num_iters)
                ).rdd
            else:
                messages = run_iterations(messages, num_iters)
        left_inputs = delivery.meet(left, delivery.send(messages))
        right_inputs = delivery.meet(
            right, delivery.send(solve_side(left_inputs), last=True)
        )
        return materialize(
            compute_factors(LEFT, left_inputs).unionByName(
                compute_factors(RIGHT, right_inputs)
            ),
            "factors",
        )


def _partition_id(side: str, inboxes: int) -> Column:
    return F.col(f"{side}_block") % inboxes


def _group(side: str, inboxes: int, width: int) -> Column:
    return F.floor(_partition_id(side, inboxes) / width).cast("int")


def _build_routing_table(assigned: DataFrame, inboxes: int, width: int) -> DataFrame:
    """Map each right index to every destination ``address`` of its factor vector."""
    bit = F.pow(2, _partition_id(LEFT, inboxes) % width).cast("int")
    address = encode_address(F.col("group"), F.bit_or(bit), width).alias("address")
    grouped = assigned.withColumn("group", _group(LEFT, inboxes, width))
    return grouped.groupBy(RIGHT, "group").agg(address)


def _inbox_count(assigned: DataFrame, blocks: int) -> int:
    """Choose the inbox count. Sharing inboxes adds reads, so it must cut writes by at least 25%."""
    min_inboxes = max(2, math.ceil(blocks / MAX_BLOCKS_PER_PARTITION))
    if min_inboxes >= blocks:
        return blocks

    def estimate_writes(inboxes: int) -> Column:
        width = group_width(blocks, inboxes)
        left_count = F.approx_count_distinct(
            F.xxhash64(LEFT, _group(RIGHT, inboxes, width))
        )
        return left_count + F.approx_count_distinct(
            F.xxhash64(RIGHT, _group(LEFT, inboxes, width))
        )

    shared, dedicated = assigned.agg(
        estimate_writes(min_inboxes), estimate_writes(blocks)
    ).first()
    return min_inboxes if shared <= 0.75 * dedicated else blocks


def _assign_blocks(entries: DataFrame, blocks: int, piece: int) -> DataFrame:
    """Assign each entry a block on both sides, salting indexes with more than ``piece`` entries."""
    spark, assigned = entries.sparkSession, entries
    for side, other in ((LEFT, RIGHT), (RIGHT, LEFT)):
        splits = entries.groupBy(side).agg(F.ceil(F.count("*") / piece).alias("pieces"))
        # Safe to collect: ``piece`` is half a block, so fewer than 2 * blocks indexes are split.
        hot_keys = create_small_df(
            spark, splits.where("pieces > 1").collect(), splits.schema
        )
        assigned = assigned.join(F.broadcast(hot_keys), side, "left")
        salt = F.pmod(F.xxhash64(other), F.coalesce("pieces", F.lit(1)))
        block = F.pmod(F.hash(side) + salt, F.lit(blocks)).cast("int")
        block_cols = {f"{side}_block": block, f"{side}_split": F.isnotnull("pieces")}
        assigned = assigned.withColumns(block_cols).drop("pieces")
    return assigned


def _pack_blocks(assigned: DataFrame, side: str, inboxes: int, width: int) -> DataFrame:
    """Serialize the entries of one side into one row per block."""
    other = RIGHT if side == LEFT else LEFT
    entries = assigned.select(
        F.col(f"{side}_block").alias("block"),
        F.col(side).alias("target"),
        F.col(f"{side}_split").alias("split"),
        F.col(other).alias("partner"),
        _partition_id(other, inboxes).alias("their_inbox"),
        "count",
        "total",
    )
    by_block = entries.groupBy("block")
    return by_block.applyInArrow(
        lambda table: pack_block(table, width), "block int, packed binary"
    )
