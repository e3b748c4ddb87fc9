"""Parsers for raw JSON Lines exports. Malformed lines are flagged and never fail the job.

Input rows have ``line_id``, ``file_name`` and ``line``, and come from a table or ``read_lines``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.operators.layout import with_pushdown_barrier
from starblend.operators.ranking import with_position

OK = "ok"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"

REVIEW_LINE_SCHEMA = (
    "user_id string, parent_asin string, rating double, text string, timestamp double"
)
PRODUCT_LINE_SCHEMA = (
    "parent_asin string, title string, main_category string, categories array<string>, "
    "store string, price string"
)
# Variant fields preserve their JSON type, whereas a string field would coerce 12 to "12".
TITLE_LINE_SCHEMA = "parent_asin variant, title variant"

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Spark's supported timestamp range (years 1 to 9999), in epoch milliseconds.
_MIN_TIMESTAMP_MS = -62_135_596_800_000
_MAX_TIMESTAMP_MS = 253_402_300_799_999


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and assign a 1-based ``line_id``, ordered by file name and line position."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    numbered = with_position(lines, ["file_name", "block", "place"])
    return numbered.select(
        (F.col("position") + 1).alias("line_id"), "file_name", "line"
    )


def _with_parsed_record(lines: DataFrame, schema: str) -> DataFrame:
    record = F.from_json("line", f"{schema}, _unparsed string", _STRICT_JSON_OPTIONS)
    return lines.withColumn("record", with_pushdown_barrier(record))


def _is_parsed() -> Column:
    return F.isnotnull("record") & F.isnull("record._unparsed")


def _classify(
    records: DataFrame,
    is_well_formed: Column,
    fields: Mapping[str, Column],
    required: Sequence[str],
) -> DataFrame:
    is_incomplete = reduce(or_, (fields[name].isNull() for name in required))
    status = (
        F.when(~is_well_formed, MALFORMED).when(is_incomplete, INCOMPLETE).otherwise(OK)
    )
    values = [
        F.when(is_well_formed, value).alias(name) for name, value in fields.items()
    ]
    return records.select(
        "line_id", status.alias("status"), *values, "file_name", "line"
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and review fields, which are null for malformed lines.

    An out-of-range timestamp is set to null and does not invalidate the review.
    """
    required = ("user_id", "parent_asin", "rating", "text")
    millis = F.col("record.timestamp")
    valid_millis = F.when(millis.between(_MIN_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), millis)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    fields = {name: F.col(f"record.{name}") for name in required}
    fields["reviewed_at"] = epoch + F.expr(
        "INTERVAL 1 MILLISECOND"
    ) * valid_millis.cast("bigint")
    is_well_formed = _is_parsed() & millis.eqNullSafe(F.rint(millis))
    return _classify(
        _with_parsed_record(lines, REVIEW_LINE_SCHEMA), is_well_formed, fields, required
    )


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and product fields, which are null for malformed lines."""
    field_names = (
        "parent_asin",
        "title",
        "main_category",
        "categories",
        "store",
        "price",
    )
    fields = {name: F.col(f"record.{name}") for name in field_names}
    records = _with_parsed_record(lines, PRODUCT_LINE_SCHEMA)
    return _classify(records, _is_parsed(), fields, required=("parent_asin", "title"))


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Parse only the product ID and title; the status is 'ok' if both are JSON strings."""
    fields = {}
    for name in ("parent_asin", "title"):
        value = F.col(f"record.{name}")
        fields[name] = F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        )
    return _classify(
        _with_parsed_record(lines, TITLE_LINE_SCHEMA),
        _is_parsed(),
        fields,
        list(fields),
    )
