"""Top-k selection and global row numbering, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from starblend.functions.numeric import array_literal
from starblend.sources.scratch import materialize

Order = Sequence[Column | str]

# Each radix selection pass builds a histogram of about 2 ** _BITS_PER_PASS buckets.
_BITS_PER_PASS = 12


def nth_smallest(df: DataFrame, value: Column | str, n: int) -> int | None:
    """Return the ``n``-th smallest integer, the largest if there are fewer, or None if empty.

    Each pass builds a histogram and narrows the search to the bucket containing the answer, so
    neither task size nor the data collected to the driver grows with ``n``.
    """
    values = df.select(value).toDF("value")
    value = F.col("value")
    low, high, count = values.agg(F.min(value), F.max(value), F.count(value)).first()
    while n < count and low < high:
        shift = max(0, (high - low).bit_length() - _BITS_PER_PASS)
        buckets = values.where(value.between(low, high)).groupBy(
            F.shiftright(value, shift)
        )
        histogram = buckets.agg(F.min(value), F.max(value), F.count(value))
        for _, low, high, count in sorted(histogram.collect()):
            if n <= count:
                break
            n -= count
    return high


def sample_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Deterministically sample at most ``n`` rows by hashing their unique key."""
    return df.where(F.xxhash64(key) <= F.lit(nth_smallest(df, F.xxhash64(key), n)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per
    input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("rank")


def collect_smallest(value: Column, k: int) -> Column:
    """Aggregate the ``k`` smallest values in order. State is bounded, including in streaming."""
    # Spark 4.1 has this aggregate, but does not expose it as a public function.
    return InternalFunction.collect_top_k(value, k, True)


def collect_by_rank(value: Column | str) -> Column:
    """Aggregate the values of a top-k group into an array ordered by ``rank``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))["value"]


def with_position(
    df: DataFrame, order_by: Order, restart_by: str | None = None
) -> DataFrame:
    """Add ``position``, a 0-based row number following ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition; only per-partition statistics are
    collected to the driver. ``restart_by`` names a low-cardinality column, and numbering restarts
    for each of its values.
    """
    order_by = [restart_by, *order_by] if restart_by else order_by
    group_col = F.col(restart_by) if restart_by else F.lit("all")
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_part": F.spark_partition_id(), "_step": F.monotonically_increasing_id()}
        ),
        "positions",
    )
    stats = (
        indexed.groupBy(group_col, "_part").agg(F.min("_step"), F.count("*")).collect()
    )

    running_counts: Counter = Counter()
    offsets: dict[object, dict[int, int]] = defaultdict(dict)
    for group, partition_id, first_id, size in sorted(stats):
        offsets[group][partition_id] = running_counts[group] - first_id
        running_counts[group] += size

    offset = F.lit(0)
    for group, by_partition in offsets.items():
        offset_array = array_literal(
            [by_partition.get(i, 0) for i in range(max(by_partition) + 1)], "bigint"
        )
        offset = F.when(group_col == group, offset_array[F.col("_part")]).otherwise(
            offset
        )
    return indexed.withColumn("position", F.col("_step") + offset).drop(
        "_part", "_step"
    )
