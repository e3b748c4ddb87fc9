"""Many-to-one joins that handle heavily skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case after a ``groupBy`` on the join key. These joins salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.operators.layout import create_small_df
from starblend.session import planned_bytes, task_count
from starblend.sources.scratch import materialize

_BUCKETS_PER_TASK = 16
# Maximum size of the bitmap filter in 64-bit words. A million keys set 3% of the bits.
_BITMAP_WORDS = 2**19


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the planner's size estimate is within the session's broadcast threshold."""
    return planned_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Prefilter ``df`` without a shuffle, keeping at least the rows whose key is in ``keys_df``.

    An outer or anti join cannot broadcast its small left side, so it would shuffle the entire large
    right side. If the keys are too large to broadcast, ``df`` is returned unfiltered.
    """
    keys = keys_df.select(*key_cols)
    return df.join(keys, list(key_cols), "left_semi") if fits_broadcast(keys) else df


def prefilter_by_keys_or_bitmap(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Like ``prefilter_by_keys``, but handle large key sets with an extra scan of ``keys_df``.

    Keys that are too large to broadcast are hashed into a bitmap of bounded size. False positives
    increase as the bitmap fills, so an exact join must follow.
    """
    if fits_broadcast(keys_df.select(*key_cols)):
        return prefilter_by_keys(df, keys_df, *key_cols)
    digest = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )
    word = F.pmod(digest, F.lit(_BITMAP_WORDS))
    bit = F.shiftrightunsigned(digest, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


class FactTable:
    """The fact side of a many-to-one join. Skew is measured only once per join key.

    Args:
        rows: The fact rows to join dimensions to.
        row_key: Columns that distinguish rows with the same join key. Salts are hashed from them,
            so partitioning is deterministic across task retries.
        costly: Whether to materialize ``rows`` rather than recompute them to measure skew.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_key: Sequence[str] = ("review_id",),
        costly: bool = False,
    ):
        self.rows = rows
        self._row_key = row_key
        self._costly = costly
        self._hot_keys: dict[str, DataFrame | None] = {}

    def lookup(
        self, dimensions: Mapping[str, DataFrame], how: str = "inner"
    ) -> DataFrame:
        """Join each dimension on its key in ``dimensions``, which must be a unique column in it.

        ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. If either side is small, broadcasting
        is left to Spark. Otherwise both are shuffled, with each hot key salted across several tasks.
        """
        large_dims = {
            key
            for key, dimension in dimensions.items()
            if not fits_broadcast(dimension)
        }
        shuffle_keys = set() if large_dims and fits_broadcast(self.rows) else large_dims
        joined = self._rereadable if shuffle_keys else self.rows
        for key, dimension in dimensions.items():
            if key in shuffle_keys:
                facts, dimension, join_keys = self._shuffle_sides(
                    joined, dimension, key
                )
                joined = facts.join(dimension, join_keys, how).drop("_salt")
            elif key in large_dims and how != "inner":
                joined = joined.join(
                    prefilter_by_keys(dimension, self.rows, key), key, how
                )
            else:
                joined = joined.join(dimension, key, how)
        return joined

    @cached_property
    def _rereadable(self) -> DataFrame:
        return materialize(self.rows, "facts") if self._costly else self.rows

    def _hot(self, key: str) -> DataFrame | None:
        """Return the hot keys with their salt counts, or None if there are none.

        A hot key has more than one task's share of the rows, so there are fewer of them than tasks.
        """
        if key not in self._hot_keys:
            spark = self.rows.sparkSession
            keys = self._rereadable.select(key).toDF("_hot_key")
            num_tasks = task_count(spark)
            # Only an oversized bucket can contain a hot key, so avoid shuffling the other keys.
            bucket = F.pmod(
                F.xxhash64("_hot_key"), F.lit(_BUCKETS_PER_TASK * num_tasks)
            )
            sizes = dict(keys.groupBy(bucket).count().collect())
            total = sum(sizes.values())
            hot_buckets = [
                index for index, size in sizes.items() if size * num_tasks > total
            ]
            num_salts = F.ceil(F.count("*") / total * num_tasks).alias("_salts")
            candidates = (
                keys.where(bucket.isin(hot_buckets)).groupBy("_hot_key").agg(num_salts)
            )
            hot_keys = hot_buckets and candidates.where("_salts > 1").collect()
            self._hot_keys[key] = (
                create_small_df(spark, hot_keys, candidates.schema)
                if hot_keys
                else None
            )
        return self._hot_keys[key]

    def _shuffle_sides(
        self, facts: DataFrame, dimension: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt any hot keys and return both sides with their join keys.

        Each fact row gets one salt, and its dimension row is replicated for every salt.
        """
        hot_keys = self._hot(key)
        if hot_keys is None:
            return facts, dimension, [key]
        num_salts = F.coalesce("_salts", F.lit(1))
        fact_salt = F.pmod(F.xxhash64(*self._row_key), num_salts)
        dimension_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        facts, dimension = (
            side.join(
                F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
            )
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
            for side, salt in ((facts, fact_salt), (dimension, dimension_salts))
        )
        return facts, dimension, [key, "_salt"]


class CachedFactTable(FactTable):
    """Context manager that caches materialized facts so iterative joins shuffle only the dimension.

    The rows are partitioned, sorted and cached once per join key. Cached blocks lost with an
    executor are recomputed from the materialized rows.
    """

    def __init__(self, rows: DataFrame, row_key: Sequence[str] = ("review_id",)):
        super().__init__(rows, row_key)
        self._pinned: dict[str, DataFrame] = {}

    def __enter__(self) -> CachedFactTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._pinned:
            self._pinned.popitem()[1].unpersist()

    def _shuffle_sides(
        self, facts: DataFrame, dimension: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        salted, dimension, join_keys = super()._shuffle_sides(facts, dimension, key)
        if facts is not self.rows:
            return salted, dimension, join_keys
        if key not in self._pinned:
            partitioned = salted.repartition(task_count(facts.sparkSession), *join_keys)
            self._pinned[key] = partitioned.sortWithinPartitions(*join_keys).persist(
                StorageLevel.DISK_ONLY
            )
            # The planner only uses a cache's partitioning once the cache is populated.
            self._pinned[key].count()
        return self._pinned[key], dimension, join_keys


def lookup(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    row_key: Sequence[str] = ("review_id",),
    costly: bool = False,
) -> DataFrame:
    """Run a one-off join of dimensions to facts; see ``FactTable`` and ``FactTable.lookup``."""
    return FactTable(facts, row_key, costly).lookup(dimensions, how)


def join_members(
    rows: DataFrame, members: DataFrame, chunk_size: int = 256
) -> DataFrame:
    """Join each row to every member of its group without exploding a large group in one task.

    ``members`` is read more than once and has two columns: the group, named as in ``rows``, and the
    member. Rows are repartitioned and joined to chunks of members before the chunks are exploded.
    """
    group_col, member_col = members.columns
    chunk_counts = members.groupBy(group_col).agg(
        F.ceil(F.count("*") / chunk_size).alias("_chunks")
    )
    chunk_counts = {group_col: materialize(chunk_counts, "chunk-counts")}
    chunks = (
        lookup(members, chunk_counts, row_key=[member_col])
        .groupBy(group_col, F.pmod(F.xxhash64(member_col), "_chunks").alias("_chunk"))
        .agg(F.collect_list(member_col).alias("_members"))
    )
    chunk_key = F.concat_ws("/", "_chunk", group_col).alias("_address")
    facts = lookup(rows, chunk_counts, row_key=rows.columns, costly=True)
    facts = facts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    )
    facts = facts.select(*rows.columns, chunk_key)
    facts = facts.repartition(task_count(rows.sparkSession), *facts.columns)
    chunks = {
        "_address": materialize(chunks.select(chunk_key, "_members"), "member-chunks")
    }
    joined = lookup(facts, chunks, row_key=rows.columns, costly=True)
    return joined.select(*rows.columns, F.explode("_members").alias(member_col))
