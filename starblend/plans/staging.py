"""Ingest raw inputs into Parquet staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.reporting import log_metrics
from starblend.sources.inputs import DerivedInputs, Inputs, english_stop_words
from starblend.sources.json_lines import (
    MALFORMED,
    OK,
    parse_product_lines,
    parse_review_lines,
)
from starblend.sources.tables import StoredTable


def stage_inputs(inputs: Inputs, staging_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the review and catalog staging tables and return DataFrames that read them back.

    Both schemas are validated before either table is written.
    """
    reviews = inputs.raw_reviews()
    products = inputs.catalog()
    return (
        StoredTable(inputs.spark, f"{staging_dir}/reviews").replace(reviews),
        StoredTable(inputs.spark, f"{staging_dir}/product_meta").replace(products),
    )


@dataclass(frozen=True)
class LineStaging:
    """A staging table for parsed export lines, with 'staged' and 'quarantine' partitions.

    Using one table means both partitions are written in a single pass and replaced together.
    """

    spark: SparkSession
    folder: str

    def replace(self, parsed: DataFrame) -> None:
        """Overwrite the table with the parsed lines. Only malformed lines keep their raw text."""
        is_malformed = F.col("status") == MALFORMED
        routed = parsed.withColumns(
            {
                "area": F.when(is_malformed, "quarantine").otherwise("staged"),
                "line": F.when(is_malformed, F.col("line")),
            }
        )
        StoredTable(self.spark, self.folder).replace(routed, partition_by=["area"])
        log_metrics(
            "staging", folder=self.folder, quarantined_lines=self.quarantined().count()
        )

    def version(self) -> str:
        """Return a version id that changes each time the table is overwritten."""
        return StoredTable(self.spark, self.folder).parts()[0]

    def staged(self) -> DataFrame:
        """Return the successfully parsed lines with their fields."""
        return self._area("staged").drop("file_name", "line")

    def quarantined(self) -> DataFrame:
        """Return the malformed lines with their file name and raw text."""
        return self._area("quarantine").select("line_id", "status", "file_name", "line")

    def outcomes(self) -> DataFrame:
        """Return every line with its status. Parsed fields are null for malformed lines."""
        rejected = self.quarantined().select("line_id", "status")
        return self.staged().unionByName(rejected, allowMissingColumns=True)

    def _area(self, name: str) -> DataFrame:
        return (
            StoredTable(self.spark, self.folder)
            .read()
            .where(F.col("area") == name)
            .drop("area")
        )


def stage_exports(
    review_lines: DataFrame,
    product_lines: DataFrame,
    staging_dir: str,
    stop_words: Sequence[str] | None = None,
) -> Inputs:
    """Stage both exports and return the 'ok' lines as inputs, using line numbers as review ids."""
    spark = review_lines.sparkSession
    parsed = {
        "reviews": parse_review_lines(review_lines),
        "product_meta": parse_product_lines(product_lines),
    }
    tables, versions = {}, {}
    for name, lines in parsed.items():
        staging = LineStaging(spark, f"{staging_dir}/{name}")
        staging.replace(lines)
        valid_lines = staging.staged().where(F.col("status") == OK)
        tables[name] = valid_lines.withColumnRenamed("line_id", "review_id")
        versions[name] = staging.version()
    resolved_stop_words = english_stop_words() if stop_words is None else stop_words
    return DerivedInputs(spark, staging_dir, tables, versions, resolved_stop_words)
