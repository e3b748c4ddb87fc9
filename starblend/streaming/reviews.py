"""Streaming review jobs. Results are independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.analytics.catalog import base_reviews
from starblend.functions.ratings import enhanced_rating, is_positive, sentiment_label
from starblend.models.matrix import PAIR
from starblend.models.sentiment import SentimentModel
from starblend.operators.ranking import collect_smallest
from starblend.settings import MIN_ACTIVE_REVIEWS
from starblend.sources.inputs import is_complete
from starblend.sources.scratch import materialize
from starblend.sources.tables import KeyedTable, StoredTable
from starblend.streaming.job import StreamJob

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def deduplicate_reviews(feed: DataFrame, keep_text: bool = True) -> DataFrame:
    """Return complete reviews deduplicated by id. Without a watermark, state is never evicted."""
    complete = feed.where(is_complete())
    # Spark does not prune columns before streaming deduplication, so drop unused text explicitly.
    return (complete if keep_text else complete.drop("text")).dropDuplicates(
        ["review_id"]
    )


def base_reviews_job(feed: DataFrame, titles: DataFrame, path: str) -> StreamJob:
    """Append each new complete review, enriched with its product title."""
    titles = materialize(titles, "titles")
    table = StoredTable(feed.sparkSession, path)
    return StreamJob(
        deduplicate_reviews(feed),
        table,
        lambda batch: base_reviews(batch, titles, "reviewed_at"),
    )


def product_ratings_job(feed: DataFrame, path: str) -> StreamJob:
    """Upsert each product's review count, mean rating, positive ratio and latest review time."""
    reviews = feed.where(is_complete())
    product_stats = reviews.groupBy("parent_asin").agg(
        F.count("*").alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg(sentiment_label()).alias("positive_ratio"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )
    return StreamJob(
        product_stats, KeyedTable(feed.sparkSession, path, ["parent_asin"])
    )


def daily_sentiment_job(feed: DataFrame, path: str) -> StreamJob:
    """Upsert daily sentiment counts by event time; late arrivals update their review date's row."""
    is_late = F.col("received_at") > F.col("reviewed_at") + F.expr(
        LATE_ARRIVAL_THRESHOLD
    )
    daily_stats = (
        deduplicate_reviews(feed.where(F.isnotnull("reviewed_at")), keep_text=False)
        .groupBy(F.col("reviewed_at").cast("date").alias("review_date"))
        .agg(
            F.count("*").alias("total_reviews"),
            F.count_if(is_positive()).alias("positive_reviews"),
            F.count_if(~is_positive()).alias("negative_reviews"),
            F.avg(sentiment_label()).alias("positive_ratio"),
            F.avg("rating").alias("avg_rating"),
            F.count_if(is_late).alias("late_reviews"),
        )
    )
    return StreamJob(daily_stats, KeyedTable(feed.sparkSession, path, ["review_date"]))


def enhanced_ratings_job(
    feed: DataFrame, model: SentimentModel, path: str
) -> StreamJob:
    """Upsert the latest enhanced rating for each user-product pair."""
    latest = F.max(F.struct("reviewed_at", "review_id", "rating", "sentiment_score"))
    ratings = (
        model.score(feed.where(is_complete()))
        .groupBy(*PAIR)
        .agg(latest.alias("latest"))
        .select(*PAIR, "latest.review_id", "latest.rating", "latest.sentiment_score")
        .withColumn("enhanced_rating", enhanced_rating())
    )
    return StreamJob(ratings, KeyedTable(feed.sparkSession, path, PAIR))


def user_activity_job(
    feed: DataFrame, path: str, min_reviews: int = MIN_ACTIVE_REVIEWS
) -> StreamJob:
    """Upsert each user's review count and the review that made them active, if any.

    Per-user state is a count and the earliest ``min_reviews`` reviews. Partial aggregation applies
    the same bound before the shuffle, so a hot key costs no more than any other.
    """
    # Order by review time ascending, nulls last.
    sort_key = F.struct(
        F.isnull("reviewed_at").alias("undated"), "reviewed_at", "review_id"
    )
    activating_review = F.get(
        collect_smallest(sort_key, min_reviews), min_reviews - 1
    ).alias("deciding")
    user_activity = (
        feed.where(is_complete())
        .groupBy("user_id")
        .agg(F.count("*").alias("review_count"), activating_review)
        .select(
            "user_id",
            "review_count",
            F.isnotnull("deciding").alias("is_active"),
            F.col("deciding.review_id").alias("activating_review_id"),
            F.col("deciding.reviewed_at").alias("active_since"),
        )
    )
    return StreamJob(user_activity, KeyedTable(feed.sparkSession, path, ["user_id"]))
