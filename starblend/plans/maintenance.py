"""Idempotent merges of new batches into stored tables. Repeating a merge writes nothing.

Each row's change label is relative to the table's initial load, so it stays the same no matter how
many times a batch is merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.models.matrix import PAIR, new_id_mappings
from starblend.operators.joins import prefilter_by_keys
from starblend.operators.ranking import first_per_group
from starblend.reporting import log_metrics
from starblend.sources.json_lines import OK, parse_title_lines
from starblend.sources.scratch import materialize
from starblend.sources.tables import KeyedTable, StoredTable


def recency_key() -> Column:
    """Return the sort key for a user-product pair's reviews: timestamp (nulls first), then id."""
    return F.struct("reviewed_at", "review_id")


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return each user's most recent rating of each product."""
    ratings = reviews.select(*PAIR, "review_id", "rating", "reviewed_at")
    return first_per_group(ratings, PAIR, [recency_key().desc()])


def as_initial_load(df: DataFrame) -> DataFrame:
    """Add the ``change`` column for a keyed table's initial load. Later merges update it."""
    return df.withColumn("change", F.lit("kept"))


def _upsert(
    table: KeyedTable, incoming: DataFrame, update_condition: Column
) -> DataFrame:
    """Insert new keys, update changed rows that meet ``update_condition``, and return the table.

    ``update_condition`` can reference the existing row through the ``stored`` struct column.
    """
    row = F.struct(*incoming.columns, "change")
    stored = prefilter_by_keys(table.read(), incoming, *table.key).select(
        *table.key, row.alias("stored")
    )
    change_type = F.when(F.col("stored.change") != "inserted", "updated").otherwise(
        "inserted"
    )
    joined = incoming.join(stored, table.key, "left").withColumn("change", change_type)
    changed_rows = joined.where(
        F.isnull("stored") | (update_condition & (row != F.col("stored")))
    )
    changes = materialize(changed_rows.drop("stored"), "changes")
    if not changes.isEmpty():
        table.upsert(changes)
    return table.read()


def merge_ratings(table: KeyedTable, reviews: DataFrame) -> DataFrame:
    """Upsert reviews into a ``latest_ratings`` table. Late data never overwrites newer ratings."""
    stored_recency = F.struct("stored.reviewed_at", "stored.review_id")
    return _upsert(table, latest_ratings(reviews), recency_key() >= stored_recency)


def merge_titles(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert titles from a raw catalog export, using the last valid line for each product."""
    parsed = materialize(
        parse_title_lines(lines).drop("file_name", "line"), "title-lines"
    )
    is_valid = F.col("status") == OK
    log_metrics("title export", ignored_lines=parsed.where(~is_valid).count())
    latest_lines = first_per_group(
        parsed.where(is_valid), ["parent_asin"], [F.desc("line_id")]
    )
    titles = latest_lines.select("parent_asin", "title")
    return _upsert(table, titles, F.col("title") != F.col("stored.title"))


def extend_mappings(table: StoredTable, reviews: DataFrame) -> DataFrame:
    """Append index mappings for unmapped ids, flagged ``is_new``, and return the table."""
    new_mappings = materialize(new_id_mappings(table.read(), reviews), "new-mappings")
    if not new_mappings.isEmpty():
        table.append(new_mappings.withColumn("is_new", F.lit(True)))
    return table.read()
