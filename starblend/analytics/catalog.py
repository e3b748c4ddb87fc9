"""Product title lookups and the base reviews table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.operators.joins import lookup
from starblend.operators.ranking import nth_smallest
from starblend.settings import require_count
from starblend.sources.inputs import is_complete

BASE_COLUMNS = ("review_id", "parent_asin", "user_id", "rating", "text", "title")
# Placeholder for a missing or empty title.
UNKNOWN_PRODUCT = "Unknown Product"


def product_titles(catalog: DataFrame) -> DataFrame:
    """Return the minimum non-null ``title`` per product, so joins never duplicate reviews."""
    with_titles = catalog.where(F.isnotnull("parent_asin") & F.isnotnull("title"))
    return with_titles.groupBy("parent_asin").agg(F.min("title").alias("title"))


def base_reviews(
    raw_reviews: DataFrame, titles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return complete reviews with their product title, or null if the product has none."""
    # Filtering last lets the skew check read only the join key; Spark still pushes the filter down.
    with_titles = lookup(raw_reviews, {"parent_asin": titles}, "left")
    return with_titles.where(is_complete()).select(*BASE_COLUMNS, *extra_columns)


def with_display_title(products: DataFrame, titles: DataFrame) -> DataFrame:
    """Add a ``product_title`` that is never null or empty. Expects one row per product."""
    display_title = F.coalesce(F.nullif("title", F.lit("")), F.lit(UNKNOWN_PRODUCT))
    with_titles = products.join(titles, "parent_asin", "left")
    return with_titles.withColumn("product_title", display_title).drop("title")


def head(raw_reviews: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` reviews with the smallest ids.

    The cutoff is computed from ids alone and applied as a filter, so the scan can skip later files.
    """
    require_count("count", count)
    cutoff_id = nth_smallest(raw_reviews, "review_id", count)
    return raw_reviews.where(F.col("review_id") <= F.lit(cutoff_id))
