"""Whether the sentiment model still behaves on new reviews as it did on its test rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starblend.functions.numeric import array_literal, array_sum
from starblend.functions.ratings import is_positive

SCORE_BINS = 10
# Log-odds bucket width for the AUC. Scores in a bucket count as ties, which bounds rows per month.
_LOG_ODDS_STEP = 1 / 1024


def compute_monthly_drift(
    new_reviews: DataFrame, baseline: DataFrame, baseline_auc: float | None
) -> DataFrame:
    """Compare each ``received_at`` month with the baseline; both inputs need scores and labels.

    ``stability_index`` is the population stability index of the two smoothed score histograms.
    Values above about 0.25 are commonly read as a shift that calls for retraining.
    """
    score = F.col("sentiment_score")
    score_bin = F.least(F.floor(score * SCORE_BINS), F.lit(SCORE_BINS - 1)).alias("bin")
    log_odds = F.log(
        F.greatest(score, F.lit(1e-300)) / F.greatest(1 - score, F.lit(1e-17))
    )
    month = F.trunc(F.col("received_at").cast("date"), "month").alias("month_start")
    bucket = F.floor(log_odds / _LOG_ODDS_STEP).alias("step")
    buckets = new_reviews.groupBy(month, score_bin, bucket).agg(
        F.count_if(is_positive()).alias("positive"),
        F.count_if(~is_positive()).alias("negative"),
    )
    score_window = Window.partitionBy("month_start").orderBy("bin", "step")
    buckets = buckets.withColumn(
        "beaten", F.sum("negative").over(score_window) - F.col("negative") / 2
    )

    review_count = F.col("positive") + F.col("negative")
    bin_counts = (
        F.sum(F.when(F.col("bin") == n, review_count).otherwise(0))
        for n in range(SCORE_BINS)
    )
    pair_count = F.sum("positive").cast("double") * F.sum("negative")
    monthly_stats = buckets.groupBy("month_start").agg(
        F.sum(review_count).alias("review_count"),
        (F.sum("positive") / F.sum(review_count)).alias("positive_ratio"),
        F.array(*bin_counts).alias("score_counts"),
        F.try_divide(F.sum(F.col("positive") * F.col("beaten")), pair_count).alias(
            "auc"
        ),
    )

    baseline_by_bin = dict(baseline.groupBy(score_bin).count().collect())
    baseline_counts = array_literal(
        [baseline_by_bin.get(n, 0) for n in range(SCORE_BINS)], "bigint"
    )
    shares = (
        _smoothed_shares(F.col("score_counts")),
        _smoothed_shares(baseline_counts),
    )
    return monthly_stats.withColumns(
        {
            "baseline_counts": baseline_counts,
            "baseline_auc": F.lit(baseline_auc).cast("double"),
            "stability_index": array_sum(
                F.zip_with(*shares, lambda p, q: (p - q) * F.log(p / q))
            ),
        }
    )


def _smoothed_shares(counts: Column) -> Column:
    return F.transform(
        counts, lambda count: (count + 1) / (array_sum(counts) + SCORE_BINS)
    )
