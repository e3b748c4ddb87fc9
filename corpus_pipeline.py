"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one. All but the last preserve the ``documents``
schema; the last adds the domain, epoch and token counts for each occurrence of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.llm.corpus import stored_steps
from starblend.llm.decontamination import drop_contaminated
from starblend.llm.jaccard_join import drop_near_duplicates
from starblend.llm.line_dedup import drop_duplicate_lines
from starblend.llm.mixing import mix_documents
from starblend.llm.quality import QualityModel
from starblend.llm.queries import TRAINING_MIX, read_table
from starblend.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return QualityModel.fit(docs).filter(docs)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping the first occurrence; drop blank documents."""
    deduplicated = drop_duplicate_lines(docs).where(F.col("text").rlike(r"\S"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the domain, language and source weights."""
    return mix_documents(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with stored_steps(spark) as scratch:
        for name, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
            scratch.release(keep=1)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
