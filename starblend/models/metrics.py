"""Metrics for evaluating models on held-out data."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starblend.functions.numeric import (
    array_literal,
    array_sum,
    floor_log2,
    is_finite,
    root_mean_square,
)
from starblend.functions.ratings import is_positive, sentiment_label
from starblend.models.matrix import ENTITY, group_by_entity, review_counts
from starblend.operators.layout import create_small_df


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC of ``sentiment_score`` as a predictor of positive ratings.

    Returns None if either class is absent.
    """
    labelled = scored.select("sentiment_score", sentiment_label().alias("label"))
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="sentiment_score", numBins=0
    )
    return evaluator.evaluate(labelled)


def confusion_by_threshold(scored: DataFrame, step_percent: int = 5) -> DataFrame:
    """Compute the confusion matrix at each threshold from 0 to 100%.

    Scores strictly above the threshold are predicted positive.
    """
    percents = range(0, 101, step_percent)
    thresholds = array_literal([percent / 100 for percent in percents])
    bucket = F.size(
        F.filter(thresholds, lambda threshold: F.col("sentiment_score") > threshold)
    )
    # Safe to collect: at most two rows per threshold, regardless of the number of reviews.
    histogram = scored.groupBy(is_positive(), bucket).count().collect()

    rows = []
    for index, percent in enumerate(percents):
        predicted_pos = Counter()
        predicted_neg = Counter()
        for label, thresholds_exceeded, count in histogram:
            (predicted_pos if thresholds_exceeded > index else predicted_neg)[
                label
            ] += count
        positives = (predicted_pos[True], predicted_pos[False])
        rows.append((percent, *positives, predicted_neg[False], predicted_neg[True]))
    return create_small_df(
        scored.sparkSession,
        rows,
        "threshold_percent int, true_positives bigint, false_positives bigint, "
        "true_negatives bigint, false_negatives bigint",
    )


def prediction_errors(
    predictions: DataFrame,
    target_col: str = "enhanced_rating",
    baseline: float | None = None,
) -> Row:
    """Compute ``scored_ratings``, ``rmse`` and ``mae`` over rows with a non-null ``prediction``.

    ``baseline_rmse`` is the RMSE of always predicting ``baseline`` on the same rows. Rows with a
    non-finite target are counted but excluded from the error metrics.
    """
    actual = F.when(is_finite(F.col(target_col)), F.col(target_col))
    error = F.col("prediction") - actual
    return (
        predictions.where(F.isnotnull("prediction"))
        .agg(
            F.count("*").alias("scored_ratings"),
            root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(F.lit(baseline) - actual).alias("baseline_rmse"),
        )
        .first()
    )


def errors_by_rating_count(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute RMSE bucketed by training rating count, separately for users and products.

    Buckets double in width and are labelled by their lower bound: 1, 2, 4, 8 and so on.
    """
    error = F.col("prediction") - F.col("enhanced_rating")
    entity_errors = group_by_entity(predictions.where(is_finite(error))).agg(
        F.count("*").alias("scored"), F.sum(error * error).alias("squares")
    )
    bucket = F.pow(2, floor_log2(F.col("review_count"))).cast("bigint")
    return (
        entity_errors.join(review_counts(train_df), ENTITY)
        .groupBy("kind", bucket.alias("min_train_ratings"))
        .agg(
            F.sum("scored").alias("scored_ratings"),
            F.sqrt(F.sum("squares") / F.sum("scored")).alias("rmse"),
        )
    )


def with_ranking_metrics(rankings: DataFrame, k: int) -> DataFrame:
    """Add ``hits``, ``recall`` and ``ndcg`` from 1-based ``hit_ranks`` and ``relevant_count``."""

    def compute_dcg(ranks: Column | str) -> Column:
        return array_sum(F.transform(ranks, lambda rank: 1 / F.log2(rank + 1)))

    ideal_ranks = F.sequence(F.lit(1), F.least("relevant_count", F.lit(k)))
    return rankings.withColumns(
        {
            "hits": F.size("hit_ranks"),
            "recall": F.size("hit_ranks") / F.col("relevant_count"),
            "ndcg": compute_dcg("hit_ranks") / compute_dcg(ideal_ranks),
        }
    ).drop("hit_ranks")
