"""Quality metrics for recommendation lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.analytics.recommendations import prefilter_history_by_pairs
from starblend.functions.numeric import share
from starblend.functions.ratings import is_positive
from starblend.models.matrix import PAIR
from starblend.models.metrics import with_ranking_metrics
from starblend.operators.histogram import histogram
from starblend.operators.ranking import collect_by_rank

# Predicted rating bands as (name, inclusive lower bound, exclusive upper bound).
QUALITY_BANDS = (
    ("1.0-2.0", -math.inf, 2.0),
    ("2.0-3.0", 2.0, 3.0),
    ("3.0-4.0", 3.0, 4.0),
    ("4.0-5.0", 4.0, math.inf),
)


def summarize_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return one row with the recommendation count and mean predicted rating (0 if empty)."""
    return recommendations.agg(
        F.count("*").alias("total_recommendations"),
        F.coalesce(F.avg("predicted_rating"), F.lit(0.0)).alias("avg_predicted_rating"),
    )


def compute_rating_histogram(recommendations: DataFrame, bins: int = 20) -> DataFrame:
    """Count recommendations per equal-width bin of predicted rating."""
    return histogram(recommendations, "predicted_rating", bins, "recommendation_count")


def summarize_quality_bands(recommendations: DataFrame) -> DataFrame:
    """Return the count and share of recommendations per band, including empty bands."""
    predicted = F.col("predicted_rating")
    bands = []
    for name, lower, upper in QUALITY_BANDS:
        count = F.count_if((predicted >= lower) & (predicted < upper))
        bands.append(F.struct(F.lit(name), count, share(count, F.count("*"))))
    band_counts = recommendations.agg(F.array(*bands).alias("bands"))
    return band_counts.select(
        F.inline("bands").alias("band", "recommendation_count", "share")
    )


def summarize_by_user(recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """Return list length and mean predicted rating per user, including users with no list."""
    user_stats = recommendations.groupBy("user_id").agg(
        F.count("*").alias("recommendation_count"),
        F.avg("predicted_rating").alias("avg_predicted_rating"),
    )
    joined = users.select("user_id", "review_count").join(user_stats, "user_id", "left")
    return joined.fillna(0, subset=["recommendation_count"])


def compute_product_exposure(
    recommendations: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count how often each reviewed product is recommended and how often it ranks first."""
    exposure = recommendations.groupBy(F.col("product_id").alias("parent_asin")).agg(
        F.count("*").alias("times_recommended"),
        F.count_if(F.col("rank") == 1).alias("times_first"),
    )
    total = recommendations.agg(F.count("*")).scalar()
    return (
        reviews.groupBy("parent_asin")
        .agg(F.count("*").alias("review_count"))
        .join(exposure, "parent_asin", "left")
        .fillna(0)
        .withColumn("exposure_share", share(F.col("times_recommended"), total))
    )


def get_future_positives(history: DataFrame, later_reviews: DataFrame) -> DataFrame:
    """Return distinct positively rated pairs in ``later_reviews`` that are not in ``history``."""
    positives = later_reviews.where(is_positive()).select(*PAIR)
    return positives.distinct().join(
        prefilter_history_by_pairs(positives, history), PAIR, "left_anti"
    )


def compute_ranking_metrics(
    recommendations: DataFrame, users: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute hits, recall and NDCG at ``k`` per user. ``users`` must have ``relevant_count``."""
    hit_flags = relevant.toDF("user_id", "product_id").withColumn("is_hit", F.lit(True))
    user_hits = (
        recommendations.join(hit_flags, ["user_id", "product_id"], "left")
        .groupBy("user_id")
        .agg(
            collect_by_rank("product_id").alias("product_ids"),
            F.sort_array(F.collect_list(F.when(F.col("is_hit"), F.col("rank")))).alias(
                "hit_ranks"
            ),
        )
    )
    joined = users.join(user_hits, "user_id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("product_ids", "hit_ranks")}
    )
    return with_ranking_metrics(joined, k)


def diff_recommendations(
    old: DataFrame, new: DataFrame, later_reviews: DataFrame
) -> DataFrame:
    """Outer join old and new recommendations, keeping both ranks and the new ``predicted_rating``.

    ``change`` is 'reviewed' if the user has since reviewed the product, and otherwise 'added',
    'dropped', 'kept' or 'moved'.
    """
    join_keys = ["user_id", "product_id"]
    old_ranks = old.select(*join_keys, F.col("rank").alias("old_rank"))
    new_ranks = new.select(
        *join_keys, F.col("rank").alias("new_rank"), "predicted_rating"
    )
    reviewed = (
        later_reviews.select("user_id", "parent_asin").distinct().toDF(*join_keys)
    )
    change = (
        F.when(F.col("is_reviewed"), "reviewed")
        .when(F.isnull("old_rank"), "added")
        .when(F.isnull("new_rank"), "dropped")
        .when(F.col("old_rank") == F.col("new_rank"), "kept")
        .otherwise("moved")
    )
    flagged = old_ranks.join(
        reviewed.withColumn("is_reviewed", F.lit(True)), join_keys, "left"
    )
    return (
        flagged.join(new_ranks, join_keys, "full")
        .withColumn("change", change)
        .drop("is_reviewed")
    )
