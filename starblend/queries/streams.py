"""Streaming jobs that process all available input and then stop.

Each job returns its output table. When rerun with the same ``output_dir``, it resumes from its
checkpoint, processes any new files and reuses the models pinned on the first run.
To run a job continuously, start its ``StreamJob`` from ``starblend.streaming`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.analytics.catalog import product_titles
from starblend.functions.numeric import distance
from starblend.models.matrix import ENTITY
from starblend.plans.run import PinnedRun
from starblend.queries.sql_parts import ARRIVALS_CTE, COMPLETE_CTE, TITLES_CTE
from starblend.sources.inputs import Inputs
from starblend.sources.scratch import output_path
from starblend.streaming import recommender, reviews
from starblend.streaming.feeds import read_table_stream


def stream_base_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append streamed reviews to the base table, dropping duplicates and incomplete rows."""
    inputs = Inputs(spark, data_dir)
    job_dir = output_path(spark, output_dir, "base-reviews")
    review_stream = read_table_stream(inputs, "new_reviews", job_dir)
    titles = product_titles(inputs.catalog())
    return reviews.base_reviews_job(
        review_stream, titles, f"{job_dir}/base_reviews"
    ).catch_up()


TITLED_ARRIVALS_SQL = f"""
WITH {ARRIVALS_CTE}, {TITLES_CTE}
SELECT review_id, parent_asin, user_id, rating, text, title, reviewed_at
FROM arrivals LEFT JOIN titles USING (parent_asin)
"""


def stream_product_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each product's review count, mean rating and positive ratio."""
    job_dir = output_path(spark, output_dir, "product-ratings")
    review_stream = read_table_stream(Inputs(spark, data_dir), "reviews", job_dir)
    return reviews.product_ratings_job(
        review_stream, f"{job_dir}/product_ratings"
    ).catch_up()


PRODUCT_RATINGS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT parent_asin, count(*) AS review_count, avg(rating) AS avg_rating,
       avg((rating >= 4)::INT) AS positive_ratio, max(reviewed_at) AS last_reviewed_at
FROM complete GROUP BY parent_asin
"""


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count positive and negative reviews per day, updating past days with late-arriving data."""
    job_dir = output_path(spark, output_dir, "daily-sentiment")
    review_stream = read_table_stream(Inputs(spark, data_dir), "new_reviews", job_dir)
    return reviews.daily_sentiment_job(
        review_stream, f"{job_dir}/daily_sentiment"
    ).catch_up()


DAILY_SENTIMENT_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT reviewed_at::DATE AS review_date, count(*) AS total_reviews,
       count(*) FILTER (rating >= 4) AS positive_reviews,
       count(*) FILTER (rating < 4) AS negative_reviews,
       avg((rating >= 4)::INT) AS positive_ratio, avg(rating) AS avg_rating,
       count(*) FILTER (received_at > reviewed_at + INTERVAL 24 HOUR) AS late_reviews
FROM arrivals WHERE reviewed_at IS NOT NULL GROUP BY 1
"""


def stream_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect each user's third review, which makes them eligible for recommendations."""
    job_dir = output_path(spark, output_dir, "user-activity")
    review_stream = read_table_stream(Inputs(spark, data_dir), "reviews", job_dir)
    users = reviews.user_activity_job(
        review_stream, f"{job_dir}/user_activity"
    ).catch_up()
    third_review_id = F.col("activating_review_id").alias("third_review_id")
    return users.where("is_active").select(
        "user_id", "review_count", third_review_id, "active_since"
    )


THIRD_REVIEWS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS review_count,
       review_id AS third_review_id, reviewed_at AS active_since
FROM complete
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at NULLS LAST, review_id) = 3
"""


def stream_enhanced_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Score incoming reviews with the saved model and keep the latest enhanced ratings."""
    job_dir = output_path(spark, output_dir, "enhanced-ratings")
    run = PinnedRun(spark, data_dir, job_dir, run_dir)
    review_stream = read_table_stream(run.inputs, "new_reviews", job_dir)
    job = reviews.enhanced_ratings_job(
        review_stream, run.sentiment_model, f"{job_dir}/enhanced_ratings"
    )
    return job.catch_up()


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Serve a stream of recommendation requests with exactly-once semantics."""
    job_dir = output_path(spark, output_dir, "answers")
    run = PinnedRun(spark, data_dir, job_dir, run_dir)
    request_stream = read_table_stream(run.inputs, "rec_requests", job_dir)
    return recommender.serving_job(
        request_stream, run.serving_lists, f"{job_dir}/answers"
    ).catch_up()


def stream_factor_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Incrementally update latent factors from the review stream between full training runs.

    Returns each user and product with its rating count (``ratings``), current ``factors`` and
    ``drift``: the distance from the trained vector, or null for new users and products.
    """
    job_dir = output_path(spark, output_dir, "live-factors")
    run = PinnedRun(spark, data_dir, job_dir, run_dir)
    review_stream = read_table_stream(run.inputs, "new_reviews", job_dir)
    current_factors = recommender.factor_updates_job(
        review_stream, run, f"{job_dir}/factors"
    ).catch_up()
    trained_factors = run.model.to_table().withColumnRenamed("factors", "trained")
    return current_factors.join(trained_factors, ENTITY, "left").select(
        *ENTITY,
        F.col("observations").alias("ratings"),
        "factors",
        distance("factors", "trained").alias("drift"),
    )
