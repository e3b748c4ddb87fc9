"""Compare text sentiment with star ratings. Inputs are reviews with a ``sentiment_score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.ratings import (
    enhanced_rating,
    is_negative,
    is_positive,
    sentiment_label,
)
from starblend.operators.histogram import histogram
from starblend.operators.layout import with_pushdown_barrier


def compute_score_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Count reviews per equal-width bin of sentiment score."""
    return histogram(scored, "sentiment_score", bins, "review_count")


def compute_rating_trend(scored: DataFrame) -> DataFrame:
    """Return the mean score per rating and the least squares regression of score on rating."""
    has_variance = F.min("rating") < F.max("rating")
    regression = F.struct(
        F.when(has_variance, F.regr_slope("sentiment_score", "rating")).alias("slope"),
        F.when(has_variance, F.regr_intercept("sentiment_score", "rating")).alias(
            "intercept"
        ),
    )
    return (
        scored.groupBy("rating")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("sentiment_score").alias("avg_score"),
        )
        .withColumn("line", scored.agg(regression).scalar())
        .select("rating", "review_count", "avg_score", "line.*")
        .withColumn(
            "fitted_score", F.col("intercept") + F.col("slope") * F.col("rating")
        )
    )


def _score_bin(bins: int) -> Column:
    index = F.least(F.floor(F.col("sentiment_score") * bins), F.lit(bins - 1))
    return index.cast("int").alias("score_bin")


def compute_rating_score_grid(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Count reviews per rating and score bin, including empty bins."""
    stats = F.struct(
        F.count("*").alias("reviews"), F.avg("sentiment_score").alias("mean")
    )
    cells = scored.groupBy("rating", _score_bin(bins)).agg(stats.alias("cell"))
    per_rating = cells.groupBy("rating").agg(
        F.sum("cell.reviews").alias("rating_total"),
        F.map_from_entries(F.collect_list(F.struct("score_bin", "cell"))).alias(
            "cells"
        ),
    )
    cell = F.try_element_at("cells", "score_bin")
    return (
        per_rating.withColumn(
            "score_bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
        )
        .select(
            "rating",
            "score_bin",
            F.coalesce(cell["reviews"], F.lit(0)).alias("review_count"),
            "rating_total",
            cell["mean"].alias("avg_score"),
        )
        .withColumn("avg_enhanced_rating", enhanced_rating(score="avg_score"))
    )


def build_product_profiles(scored: DataFrame) -> DataFrame:
    """Return each product's review count, mean rating, mean sentiment and mean enhanced rating."""
    return (
        scored.groupBy("parent_asin")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.avg("sentiment_score").alias("sentiment_score"),
        )
        .withColumn("avg_enhanced_rating", enhanced_rating(rating="avg_rating"))
    )


def find_sentiment_mismatches(scored: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Return reviews whose sentiment matches their rating with probability below ``threshold``."""
    negative_text = is_positive() & (F.col("sentiment_score") < threshold)
    positive_text = is_negative() & (F.col("sentiment_score") > 1 - threshold)
    mismatch = F.when(negative_text, "negative_text").otherwise("positive_text")
    scored = scored.withColumn(
        "sentiment_score", with_pushdown_barrier(F.col("sentiment_score"))
    )
    mismatched = scored.where(negative_text | positive_text)
    return mismatched.withColumns(
        {"enhanced_rating": enhanced_rating(), "mismatch": mismatch}
    )


def compute_calibration_curve(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Return the mean score and observed positive rate for each non-empty score bin."""
    return scored.groupBy(_score_bin(bins)).agg(
        F.count("*").alias("review_count"),
        F.avg("sentiment_score").alias("avg_score"),
        F.avg(sentiment_label()).alias("positive_ratio"),
    )
