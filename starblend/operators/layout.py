"""Helpers for controlling partitioning and query planning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starblend.session import planned_bytes

# Below this row count, a task in an iterative fit costs more to schedule than to run.
MIN_TRAINING_PARTITION_ROWS = 30_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, with a size known to the planner."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_if_small(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Repartition a scan across all cores only if it is too small to split well."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = df.sparkSession._jconf.filesOpenCostInBytes()
    return (
        df
        if planned_bytes(df) > cores * min_split_bytes
        else df.repartition(cores, key)
    )


def with_pushdown_barrier(column: Column) -> Column:
    """Prevent predicate pushdown from duplicating and re-evaluating an expensive expression.

    Spark pushes filters through projections and shuffles, but not through a generator.
    """
    return F.explode(F.array(column))


def coalesce_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce small partitions for iterative training, without a shuffle."""
    return df.coalesce(max(2, row_count // MIN_TRAINING_PARTITION_ROWS))
