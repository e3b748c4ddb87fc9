"""Monthly metrics. Windows run over monthly aggregates, so the month count bounds their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starblend.functions.ratings import is_positive

# 2^14 registers give a standard error of 0.8% in 8 KB per sketch.
SKETCH_BITS = 14


def _group_by_month(reviews: DataFrame, *keys: str) -> GroupedData:
    month = F.trunc(F.col("reviewed_at").cast("date"), "month").alias("month_start")
    return reviews.where(F.isnotnull("reviewed_at")).groupBy(*keys, month)


def compute_monthly_product_stats(reviews: DataFrame) -> DataFrame:
    """Compute monthly and cumulative rating statistics for each product."""
    monthly = _group_by_month(reviews, "parent_asin").agg(
        F.count("*").alias("review_count"),
        F.sum("rating").alias("stars"),
        F.count_if(is_positive()).alias("positives"),
    )
    cumulative_window = Window.partitionBy("parent_asin").orderBy("month_start")
    reviews_to_date = F.sum("review_count").over(cumulative_window)
    return monthly.select(
        "parent_asin",
        "month_start",
        "review_count",
        (F.col("stars") / F.col("review_count")).alias("avg_rating"),
        (F.col("positives") / F.col("review_count")).alias("positive_ratio"),
        reviews_to_date.alias("reviews_to_date"),
        (F.sum("stars").over(cumulative_window) / reviews_to_date).alias(
            "avg_rating_to_date"
        ),
    )


def estimate_monthly_reach(reviews: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct users and products with HyperLogLog sketches."""
    # Ids are hashed first, because the sketch would ignore an empty string.
    monthly = _group_by_month(reviews).agg(
        F.count("*").alias("review_count"),
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"),
        F.hll_sketch_agg(F.xxhash64("parent_asin"), SKETCH_BITS).alias("products"),
    )
    cumulative_window = Window.orderBy("month_start")
    sketches = {
        "approx_users": F.col("users"),
        "approx_products": F.col("products"),
        "approx_users_to_date": F.hll_union_agg("users").over(cumulative_window),
        "approx_products_to_date": F.hll_union_agg("products").over(cumulative_window),
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return monthly.select("month_start", "review_count", *estimates)
