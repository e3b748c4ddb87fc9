"""File-based streaming sources for Parquet tables."""

from __future__ import annotations

import math
import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starblend.session import planned_bytes
from starblend.settings import require_count
from starblend.sources.files import Journal, Location, unique_name
from starblend.sources.inputs import Inputs

MAX_BATCH_BYTES = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land at ``path``, oldest first, at least one per batch."""
    require_count("batch_bytes", batch_bytes)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # By default, Spark skips files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_table_stream(
    inputs: Inputs, name: str, work_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream an input table's existing and newly arriving files using its declared schema.

    Micro-batches are capped at ``1 / num_batches`` of the table and at ``MAX_BATCH_BYTES``. Files
    are read in place, except those over the cap on the first run, which are split into smaller
    copies in ``work_dir``. A manifest there tracks them to prevent duplicate rows after a restart.
    """
    require_count("batches", num_batches, low=2)
    spark = inputs.spark
    df = inputs.table(name)
    path = inputs.path(name)
    batch_bytes = min(MAX_BATCH_BYTES, planned_bytes(df) // num_batches + 1)
    journal = Journal(spark, f"{work_dir}/_feed_{name}")
    if not len(journal):
        oversized_files = (
            inputs.files(name).where(F.col("length") > batch_bytes).select("file")
        )
        files = [row.file for row in oversized_files.collect()]
        journal.write(0, _split_files(df, files, work_dir, num_batches))
    manifest = journal.read(0)

    location = Location(spark, path)
    # The file stream source accepts a single file only as a glob pattern.
    source_path = (
        f"{path[:-1]}[{path[-1]}]" if location.fs.isFile(location.path) else path
    )
    unsplit_df = read_parquet_stream(spark, source_path, df.schema, batch_bytes)
    unsplit_df = unsplit_df.where(~F.col("_metadata.file_path").isin(manifest["files"]))
    return read_parquet_stream(
        spark, manifest["folder"], df.schema, manifest["batch_bytes"]
    ).unionByName(unsplit_df)


def _split_files(
    table: DataFrame, files: list[str], work_dir: str, num_batches: int
) -> dict:
    """Split files into smaller copies with modification times in file order; return a manifest."""
    spark = table.sparkSession
    split_dir = f"{work_dir}/{unique_name('feed')}"
    df = table.where(F.col("_metadata.file_path").isin(files))
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        split_dir
    )
    split_df = spark.read.schema(df.schema).parquet(split_dir)
    now = int(time.time())
    for age_seconds, uri in enumerate(sorted(split_df.inputFiles(), reverse=True)):
        split_file = Location(spark, unquote(uri))
        split_file.fs.setTimes(split_file.path, (now - age_seconds) * 1000, -1)
    batch_bytes = min(MAX_BATCH_BYTES, planned_bytes(split_df) // num_batches + 1)
    return {"files": files, "folder": split_dir, "batch_bytes": batch_bytes}
