import numpy as np
import pytest
from pyspark.sql import functions as F

from starblend.analytics import trends, vocabulary
from starblend.queries import dataset


def test_approx_length_quantiles_are_within_rank_error(shop):
    rows = shop.rows(dataset.approx_length_quantiles)
    assert len(rows) == 5 * shop.reviews.rating.nunique()
    for rating, percentile, count, length in rows:
        lengths = np.sort(shop.reviews.text[shop.reviews.rating == rating].map(len))
        ranks = np.flatnonzero(lengths == length) + 1
        assert count == len(lengths)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.005 * count + 1


def test_monthly_reach_is_close_to_exact_counts(shop):
    dated_reviews = shop.reviews.dropna(subset="reviewed_at")
    months = np.array([ts.date().replace(day=1) for ts in dated_reviews.reviewed_at])
    rows = shop.rows(dataset.approx_monthly_reach)
    assert sorted(row.month_start for row in rows) == sorted(set(months))
    for month, count, *estimates in rows:
        windows = (dated_reviews[months == month], dated_reviews[months <= month])
        exact = [
            window[key].nunique()
            for window in windows
            for key in ("user_id", "parent_asin")
        ]
        assert count == len(windows[0])
        assert estimates == pytest.approx(exact, rel=0.05)


def test_monthly_reach_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    reviews = spark.range(300_000).select(
        F.col("id").cast("string").alias("user_id"),
        (F.col("id") % 50_000).cast("string").alias("parent_asin"),
        F.make_date(F.lit(2023), F.col("id") % 3 + 1, F.lit(9)).alias("reviewed_at"),
    )
    latest_month = max(trends.estimate_monthly_reach(reviews).collect())
    assert latest_month[2:] == pytest.approx(
        (100_000, 50_000, 300_000, 50_000), rel=0.05
    )


def test_frequent_terms_are_accurate_when_vocabulary_exceeds_sketch_size(spark):
    id_col = F.col("id")
    term = (
        F.when(id_col % 200 == 0, "borderline")
        .when(id_col % 260 == 1, "scarce")
        .when(id_col % 10 == 2, "common")
        .otherwise(id_col.cast("string"))
    )
    reviews = spark.range(400_000).select(
        F.lit(5.0).alias("rating"), F.array(term).alias("terms")
    )
    actual = dict(vocabulary.find_frequent_terms(reviews).drop("sentiment").collect())
    assert actual == pytest.approx({"borderline": 2000, "common": 40_000}, abs=400)
