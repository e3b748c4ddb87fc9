"""Summary statistics for complete reviews: counts, distributions, top users and top products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.analytics.catalog import with_display_title
from starblend.functions.numeric import array_literal, share
from starblend.functions.ratings import (
    is_non_neutral,
    is_positive,
    sentiment_label,
    sentiment_name,
)
from starblend.functions.text import text_length
from starblend.models.matrix import PAIR
from starblend.operators.histogram import histogram
from starblend.operators.joins import lookup
from starblend.operators.layout import create_small_df
from starblend.settings import MIN_ACTIVE_REVIEWS
from starblend.sources.schemas import require_columns
from starblend.sources.scratch import materialize


def dataset_stats(reviews: DataFrame) -> DataFrame:
    """Return one row with the review, user and product counts and the mean rating."""
    return reviews.agg(
        F.count("*").alias("total_reviews"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("parent_asin").alias("unique_products"),
        F.avg("rating").alias("avg_rating"),
    )


def _with_share(counts: DataFrame) -> DataFrame:
    total = counts.agg(F.sum("review_count")).scalar()
    return counts.withColumn("share", F.col("review_count") / total)


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Return the count and share of reviews per observed rating, in ascending rating order."""
    counts = reviews.groupBy("rating").agg(F.count("*").alias("review_count"))
    return _with_share(counts).orderBy("rating")


def compute_label_distribution(reviews: DataFrame) -> DataFrame:
    """Return the count and share of reviews per observed sentiment label."""
    label_columns = [
        sentiment_label().alias("sentiment_label"),
        sentiment_name().alias("sentiment"),
    ]
    return _with_share(
        reviews.groupBy(*label_columns).agg(F.count("*").alias("review_count"))
    )


def compute_label_stats(reviews: DataFrame) -> DataFrame:
    """Return one row of label counts. Neutral reviews are also counted as negative."""
    require_columns(reviews, {"rating": "double"}, "reviews")
    return reviews.agg(
        F.count("*").alias("total_reviews"),
        F.count_if(is_positive()).alias("positive_reviews"),
        F.count_if(~is_positive()).alias("negative_reviews"),
        F.count_if(~is_non_neutral()).alias("neutral_reviews"),
        share(F.count_if(is_positive()), F.count("*")).alias("positive_ratio"),
    )


def text_length_histogram(reviews: DataFrame, bins: int = 30) -> DataFrame:
    """Count reviews per equal-width bin of text length, scanning the text column once."""
    lengths = reviews.groupBy(text_length(F.col("text")).alias("length")).count()
    lengths = materialize(lengths, "text-lengths")
    return histogram(lengths, "length", bins, "review_count", weight="count")


def compute_text_length_percentiles(
    reviews: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate text length percentiles per rating, with rank error 1 / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    lengths = F.percentile_approx(text_length(F.col("text")), fractions, accuracy)
    return (
        reviews.groupBy("rating")
        .agg(F.count("*").alias("review_count"), lengths.alias("lengths"))
        .select("*", F.posexplode("lengths").alias("offset", "text_length"))
        .withColumn("percentile", array_literal(percentiles, "int")[F.col("offset")])
        .select("rating", "percentile", "review_count", "text_length")
    )


def _top_by_review_count(reviews: DataFrame, key: str, count: int) -> DataFrame:
    top_counts = reviews.groupBy(key).count().orderBy(F.desc("count"), key).limit(count)
    sorted_counts = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), key, "count"))
    )
    return (
        top_counts.agg(sorted_counts.alias("leaders"))
        .select(F.posexplode("leaders").alias("offset", "leader"))
        .select(F.col("offset") + 1, f"leader.{key}", "leader.count")
        .toDF("rank", key, "review_count")
    )


def get_top_users(reviews: DataFrame, count: int = 10) -> DataFrame:
    """Return the users with the most reviews, breaking ties by ascending id."""
    return _top_by_review_count(reviews, "user_id", count)


def get_top_products(
    reviews: DataFrame, titles: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most reviewed products with their titles, breaking ties by ascending id."""
    ranking = _top_by_review_count(reviews, "parent_asin", count)
    top_rows = ranking.collect()
    # A filter on literal ids is pushed down to the catalog scan, ahead of any aggregation.
    top_titles = titles.where(
        F.col("parent_asin").isin([row.parent_asin for row in top_rows])
    )
    with_titles = with_display_title(
        create_small_df(reviews.sparkSession, top_rows, ranking.schema), top_titles
    )
    return with_titles.select("rank", "parent_asin", "product_title", "review_count")


def active_users(
    reviews: DataFrame, min_reviews: int = MIN_ACTIVE_REVIEWS
) -> DataFrame:
    """Return review and distinct product counts for users with at least ``min_reviews`` reviews."""
    return (
        reviews.groupBy("user_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("parent_asin").alias("product_count"),
        )
        .where(F.col("review_count") >= min_reviews)
    )


def compute_matrix_stats(reviews: DataFrame) -> DataFrame:
    """Return one row with the dimensions, density and sparsity of the user-product matrix."""
    pair_counts = reviews.groupBy(*PAIR).count()
    stats = pair_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("num_ratings"),
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("parent_asin").alias("num_products"),
        F.count("*").alias("rated_pairs"),
    )
    # num_users * num_products can overflow a bigint; cast to double so density stays defined.
    density = F.try_divide(
        "rated_pairs", F.col("num_users").cast("double") * F.col("num_products")
    )
    cells = F.try_multiply("num_users", "num_products")
    return stats.withColumns(
        {"cells": cells, "density": density, "sparsity": 1 - density}
    )


def compute_category_rollup(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up review metrics by category and store, with category subtotals and a grand total."""
    dimensions = ["main_category", "store"]
    product_dims = catalog.groupBy("parent_asin").agg(
        *(F.min(name).alias(name) for name in dimensions)
    )

    # Each product has one category and store, so its metrics are additive. Only users need a
    # distinct count at each level.
    per_product = (
        ratings.groupBy("parent_asin")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("rating").alias("stars"),
            F.count_if(is_positive()).alias("positives"),
        )
        .join(product_dims, "parent_asin", "left")
    )
    user_rows = lookup(ratings, {"parent_asin": product_dims}, "left").select(
        *dimensions, "user_id"
    )
    levels = array_literal(["store", "category", "total"], "string")
    rolled_up = (
        per_product.unionByName(user_rows, allowMissingColumns=True)
        .fillna("Unknown", subset=dimensions)
        .rollup(*dimensions)
        .agg(
            levels[F.bit_count(F.grouping_id())].alias("level"),
            F.sum("reviews").alias("review_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count("parent_asin").alias("unique_products"),
            (F.sum("stars") / F.sum("reviews")).alias("avg_rating"),
            (F.sum("positives") / F.sum("reviews")).alias("positive_ratio"),
        )
        .fillna("All", subset=dimensions)
    )
    return rolled_up.select("level", *rolled_up.drop("level").columns)
