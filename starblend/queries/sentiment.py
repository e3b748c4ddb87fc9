"""Training, judging and applying the sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.analytics import overview, sentiment, vocabulary
from starblend.analytics.catalog import with_display_title
from starblend.analytics.drift import compute_monthly_drift
from starblend.functions.ratings import enhanced_rating, is_non_neutral, sentiment_label
from starblend.functions.splits import TEST, in_split
from starblend.functions.text import with_tokens
from starblend.models.matrix import PAIR
from starblend.models.metrics import confusion_by_threshold
from starblend.models.sentiment import DEFAULT_SCORE, score_out_of_fold, sentiment_split
from starblend.operators.layout import repartition_if_small
from starblend.plans.run import Run
from starblend.queries.sql_parts import COMPLETE_CTE
from starblend.reporting import log_metrics
from starblend.sources.inputs import Inputs
from starblend.sources.scratch import materialize


def sentiment_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and neutral reviews based on star rating."""
    return overview.compute_label_stats(Inputs(spark, data_dir).reviews())


LABEL_STATS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT count(*) AS total_reviews, count(*) FILTER (rating >= 4) AS positive_reviews,
       count(*) FILTER (rating < 4) AS negative_reviews,
       count(*) FILTER (rating > 2 AND rating < 4) AS neutral_reviews,
       coalesce(avg((rating >= 4)::INT), 0) AS positive_ratio
FROM complete
"""


def sentiment_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each sentiment label, suitable for a pie chart."""
    return overview.compute_label_distribution(Inputs(spark, data_dir).reviews())


LABEL_DISTRIBUTION_SQL = f"""
WITH {COMPLETE_CTE}
SELECT (rating >= 4)::DOUBLE AS sentiment_label,
       if(rating >= 4, 'positive', 'negative') AS sentiment, count(*) AS review_count,
       count(*) / (SELECT count(*) FROM complete) AS share
FROM complete GROUP BY 1, 2
"""


def sentiment_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the non-neutral reviews and split them 80/20, as the sentiment model does."""
    labeled_reviews = (
        Inputs(spark, data_dir)
        .reviews()
        .where(is_non_neutral())
        .withColumns({"sentiment_label": sentiment_label(), "split": sentiment_split()})
    )
    examples = materialize(
        labeled_reviews.select("review_id", "sentiment_label", "split"), "split"
    )
    log_metrics("sentiment split", **dict(examples.groupBy("split").count().collect()))
    return examples


def score_review_sentiment(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Train the sentiment model on labels taken from the stars, and score every review."""
    run = Run(spark, data_dir, run_dir)
    non_neutral_count = run.scored.where(is_non_neutral()).count()
    log_metrics(
        "sentiment model",
        non_neutral_rows=non_neutral_count,
        test_auc=run.sentiment_auc,
    )
    return run.scored.select(
        "review_id",
        "rating",
        sentiment_label().alias("sentiment_label"),
        "split",
        "sentiment_score",
        (F.col("sentiment_score") > DEFAULT_SCORE).cast("double").alias("prediction"),
    )


def evaluate_sentiment_model(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Judge the sentiment model on its test rows: AUC, and confusion counts per threshold."""
    run = Run(spark, data_dir, run_dir)
    confusion_counts = confusion_by_threshold(run.scored.where(in_split(TEST)))
    return confusion_counts.withColumn("auc", F.lit(run.sentiment_auc).cast("double"))


def score_new_reviews(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Score new reviews with the saved model trained on historical reviews."""
    run = Run(spark, data_dir, run_dir)
    return run.score_new(repartition_if_small(run.inputs.deliveries()))


def sentiment_drift_report(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Compare monthly scores and AUC of new reviews with the test set to decide when to retrain."""
    run = Run(spark, data_dir, run_dir)
    scored_new_reviews = run.score_new(
        repartition_if_small(
            run.inputs.deliveries("received_at").where(is_non_neutral())
        )
    )
    return compute_monthly_drift(
        scored_new_reviews, run.scored.where(in_split(TEST)), run.sentiment_auc
    )


def out_of_fold_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with a model that was not trained on it, to avoid label leakage."""
    inputs = Inputs(spark, data_dir)
    scored = score_out_of_fold(inputs.reviews(), inputs.stop_words())
    return scored.drop(*PAIR).withColumn("enhanced_rating", enhanced_rating())


def sentiment_score_histogram(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of sentiment scores with 30 equal-width bins."""
    return sentiment.compute_score_histogram(Run(spark, data_dir, run_dir).scored)


def rating_sentiment_trend(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Compare the mean sentiment score per rating with a linear fit over all reviews."""
    return sentiment.compute_rating_trend(Run(spark, data_dir, run_dir).scored)


def rating_score_grid(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Count reviews by rating and sentiment score for a binned scatter plot of bounded size."""
    return sentiment.compute_rating_score_grid(Run(spark, data_dir, run_dir).scored)


def product_sentiment_profile(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return the title, mean rating and mean sentiment score of each reviewed product."""
    run = Run(spark, data_dir, run_dir)
    profiles = sentiment.build_product_profiles(run.scored)
    with_titles = with_display_title(profiles, run.titles)
    return with_titles.select(
        "parent_asin", "product_title", *profiles.drop("parent_asin").columns
    )


def rating_text_mismatches(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Find reviews whose text sentiment strongly contradicts their star rating."""
    run = Run(spark, data_dir, run_dir)
    # Rescoring takes a single scan, whereas joining the stored scores would shuffle all review text.
    return sentiment.find_sentiment_mismatches(
        run.sentiment_model.score(repartition_if_small(run.reviews))
    )


def sentiment_calibration(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Compute the test set calibration curve; rating blending assumes calibrated probabilities."""
    return sentiment.compute_calibration_curve(
        Run(spark, data_dir, run_dir).scored.where(in_split(TEST))
    )


def sentiment_feature_weights(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return each hash bucket's top term and its log-odds contribution per occurrence.

    The empty token produced by consecutive whitespace is included because the model counts it too.
    """
    run = Run(spark, data_dir, run_dir)
    model = run.sentiment_model
    tokenized = with_tokens(repartition_if_small(run.reviews), model.stop_words)
    reviews = tokenized.withColumnRenamed("filtered_tokens", "terms")
    buckets = vocabulary.count_bucket_collisions(reviews, len(model.idf))
    return buckets.withColumn("weight", model.weights()[F.col("bucket")])
