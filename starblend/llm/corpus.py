"""Shared helpers for corpus operators: text batching, scratch storage and training data sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starblend.llm.words import text_batch_slices
from starblend.operators.layout import repartition_if_small
from starblend.session import overridden
from starblend.settings import SEED, require_count
from starblend.sources.scratch import Scratch

_STEP_SETTINGS = {
    # Every step materializes its output, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Joins between materialized tables rely on AQE to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch storage for a multi-step job, with Spark configured to free disk space early."""
    with overridden(spark, _STEP_SETTINGS), Scratch(spark) as scratch:
        yield scratch


def select_texts(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and ``text`` columns, dropping null ids and replacing null text with ''."""
    valid_docs = documents.where(F.col(id_col).isNotNull())
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return repartition_if_small(
        valid_docs.select(F.col(id_col).cast("bigint"), text), id_col
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow record batches, limiting the total ``text`` size per batch."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_batch_slices(batch["text"]):
                yield func(batch[chunk])

    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to texts in size-limited batches."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_batch_slices(texts)]
        )

    return apply_in_batches


@dataclass(frozen=True)
class SampleSize:
    """Per-class limits on the training data collected to the driver."""

    documents: int = 4000
    total_bytes: int = 12 * 2**20

    def __post_init__(self) -> None:
        require_count("documents", self.documents)
        require_count("total_bytes", self.total_bytes)


def sample_training_data(
    documents: DataFrame, labels: DataFrame, limits: SampleSize
) -> pa.Table:
    """Collect a deterministic text sample per class in ``labels`` (``doc_id``, boolean ``label``).

    Documents are taken in id hash order until either limit is reached. Texts are never truncated.
    """
    sort_keys = (F.xxhash64(F.lit(SEED), "doc_id"), "doc_id")
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    positive, negative = (
        matched_labels.where(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(limits.documents)
        for label in (True, False)
    )
    candidates = select_texts(documents).join(
        F.broadcast(positive.union(negative)), "doc_id"
    )
    eligible = candidates.where(F.octet_length("text") <= limits.total_bytes).distinct()
    label_window = Window.partitionBy("label").orderBy(*sort_keys)
    cumulative = eligible.withColumn(
        "_bytes", F.sum(F.octet_length("text")).over(label_window)
    )
    sample = (
        cumulative.where(F.col("_bytes") <= limits.total_bytes).drop("_bytes").toArrow()
    )
    return sample.sort_by(
        [(column, "ascending") for column in ("doc_id", "label", "text")]
    )
