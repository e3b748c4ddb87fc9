import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from starblend.analytics.sentiment import compute_rating_trend
from starblend.functions.ratings import is_non_neutral, sentiment_label
from starblend.functions.text import clean_text
from starblend.models.sentiment import (
    SentimentModel,
    count_terms,
    fit_sentiment,
    score_out_of_fold,
)
from starblend.queries import sentiment
from starblend.queries.sql_parts import ARRIVALS_CTE
from starblend.settings import SentimentSettings
from tests.brute_force import assert_same_rows, auc, bucket, clean, tokens

SCHEMA = (
    "review_id long, user_id string, parent_asin string, rating double, text string"
)
FAST_SETTINGS = SentimentSettings(max_iter=10)


def test_scores_match_standard_mllib_pipeline(odd):
    reviews = odd.run().reviews
    model = fit_sentiment(
        count_terms(reviews, odd.stop_words), odd.stop_words, FAST_SETTINGS
    )
    input_df = reviews.withColumns(
        {"clean": clean_text(F.col("text")), "label": sentiment_label()}
    )
    stages = [
        Tokenizer(inputCol="clean", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=odd.stop_words),
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=1000),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=FAST_SETTINGS.max_iter),
    ]
    mllib_df = (
        Pipeline(stages=stages)
        .fit(input_df.where(is_non_neutral()))
        .transform(input_df)
    )
    expected = [
        (row.review_id, float(row.probability[1])) for row in mllib_df.collect()
    ]
    actual = model.score(reviews).select("review_id", "sentiment_score")
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize(("rating", "score"), [(3.0, 0.5), (5.0, 1.0), (1.0, 0.0)])
def test_save_load_round_trip_with_fewer_than_two_classes(
    spark, tmp_path, rating, score
):
    rows = [(1, "u", "p", rating, "fine"), (2, "u", "p", rating, "")]
    reviews = spark.createDataFrame(rows, SCHEMA)
    fit_sentiment(count_terms(reviews, []), []).save(spark, str(tmp_path))
    scored_df = SentimentModel.load(spark, str(tmp_path)).score(reviews)
    assert [row.sentiment_score for row in scored_df.collect()] == [score, score]


def test_null_features_get_neutral_score(odd):
    df = count_terms(odd.run().reviews.limit(1), [])
    null_df = df.withColumn(
        "term_counts", F.when(F.col("review_id") < 0, F.col("term_counts"))
    )
    assert null_df.select(odd.run().sentiment_model.probability()).collect() == [(0.5,)]


def test_all_reviews_are_scored_and_auc_is_reported(shop, reported):
    actual = shop.trained_frame(sentiment.score_review_sentiment)
    assert sorted(actual.review_id) == list(shop.reviews.review_id)
    assert actual.sentiment_score.between(0, 1).all()
    assert (actual.sentiment_label == (actual.rating >= 4)).all()
    assert (actual.prediction == (actual.sentiment_score > 0.5)).all()
    assert ((actual.split == "neutral") == actual.rating.between(2, 4, "neither")).all()
    assert (
        shop.scored.groupby(shop.scored.text.map(clean)).sentiment_score.nunique() == 1
    ).all()

    test = actual[actual.split == "test"]
    assert reported("sentiment model") == {
        "non_neutral_rows": (actual.split != "neutral").sum(),
        "test_auc": pytest.approx(auc(test.rating, test.sentiment_score)),
    }


def test_model_generalizes_to_unseen_reviews(sample):
    test = sample.scored[sample.scored.split == "test"]
    new_reviews = sample.trained_frame(sentiment.score_new_reviews)
    assert auc(test.rating, test.sentiment_score) > 0.8
    assert ((test.sentiment_score > 0.5) == (test.rating >= 4)).mean() > 0.85
    assert auc(new_reviews.rating, new_reviews.sentiment_score) > 0.8


def test_training_split_matches_model_and_keeps_ratio_per_label(shop):
    rows = shop.rows(sentiment.sentiment_training_split)
    labelled = shop.scored[shop.scored.split != "neutral"]
    assert_same_rows(
        rows, zip(labelled.review_id, (labelled.rating >= 4) * 1.0, labelled.split)
    )
    for labels in ({0.0}, {1.0}, {0.0, 1.0}):
        splits = [row.split for row in rows if row.sentiment_label in labels]
        assert abs(splits.count("train") - 0.8 * len(splits)) <= 2 * math.sqrt(
            len(splits)
        )


def test_confusion_matrix_matches_reference(shop):
    test = shop.scored[shop.scored.split == "test"]
    y_true = test.rating >= 4
    test_auc = auc(test.rating, test.sentiment_score)
    expected = []
    for threshold_pct in range(0, 101, 5):
        y_pred = test.sentiment_score > threshold_pct / 100
        masks = (y_pred & y_true, y_pred & ~y_true, ~y_pred & ~y_true, ~y_pred & y_true)
        expected.append((threshold_pct, *(int(mask.sum()) for mask in masks), test_auc))
    assert_same_rows(shop.trained_rows(sentiment.evaluate_sentiment_model), expected)


def test_new_review_scores_match_existing_reviews_with_same_text(shop):
    rows = shop.trained_rows(sentiment.score_new_reviews)
    assert sorted(row.review_id for row in rows) == list(shop.new_reviews.review_id)
    score_by_text = dict(zip(shop.scored.text.map(clean), shop.scored.sentiment_score))
    texts = dict(zip(shop.new_reviews.review_id, shop.new_reviews.text.map(clean)))
    for row in rows:
        assert row.sentiment_score == score_by_text.get(
            texts[row.review_id], row.sentiment_score
        )
        assert row.enhanced_rating == pytest.approx(
            row.rating * 0.7 + row.sentiment_score * 1.5
        )


def test_out_of_fold_scores_are_accurate_and_folds_group_by_user_and_product(sample):
    actual = sentiment.out_of_fold_sentiment(sample.spark, sample.folder).toPandas()
    actual = actual.merge(sample.reviews, on=["review_id", "rating"], validate="1:1")
    assert len(actual) == len(sample.reviews)
    assert auc(actual.rating, actual.sentiment_score) > 0.8
    assert actual.groupby(["user_id", "parent_asin"]).fold.nunique().max() == 1
    fold_fractions = actual.fold.value_counts(normalize=True).to_dict()
    assert fold_fractions == pytest.approx(dict.fromkeys(range(5), 0.2), abs=0.02)


def test_out_of_fold_scores_have_no_label_leakage(spark):
    # Each text is a unique synthetic token, so only a model trained on a row can predict its label.
    words = [
        "".join("abcdefghij"[int(digit)] for digit in f"{n:03d}") for n in range(300)
    ]
    rows = [(n, word, "p", [1.0, 5.0][n % 2], word) for n, word in enumerate(words)]
    scored = score_out_of_fold(
        spark.createDataFrame(rows, SCHEMA), [], 3, FAST_SETTINGS
    ).toPandas()
    assert auc(scored.rating, scored.sentiment_score) < 0.6


def test_score_histogram_matches_numpy(shop):
    counts, edges = np.histogram(shop.scored.sentiment_score, 30)
    expected = (
        zip(range(30), edges, edges[1:], counts.tolist()) if len(shop.scored) else []
    )
    assert_same_rows(shop.trained_rows(sentiment.sentiment_score_histogram), expected)


def test_trend_matches_numpy(shop):
    expected = []
    for rating, scores in shop.scored.groupby("rating").sentiment_score:
        coeffs = np.polyfit(shop.scored.rating, shop.scored.sentiment_score, 1)
        expected.append(
            (rating, len(scores), scores.mean(), *coeffs, np.polyval(coeffs, rating))
        )
    assert_same_rows(shop.trained_rows(sentiment.rating_sentiment_trend), expected)


def test_trend_is_null_for_single_distinct_rating(spark):
    rows = [(4.1, n / 10) for n in range(11)]
    scored_df = spark.createDataFrame(rows, ["rating", "sentiment_score"])
    assert_same_rows(
        compute_rating_trend(scored_df).collect(), [(4.1, 11, 0.5, None, None, None)]
    )


def test_grid_has_ten_score_bins_per_rating(shop):
    expected = []
    for rating, scores in shop.scored.groupby("rating").sentiment_score:
        for score_bin in range(10):
            cell = scores[np.minimum(np.floor(scores * 10), 9) == score_bin]
            means = (
                (cell.mean(), rating * 0.7 + cell.mean() * 1.5)
                if len(cell)
                else (None, None)
            )
            expected.append((rating, score_bin, len(cell), len(scores), *means))
    assert_same_rows(shop.trained_rows(sentiment.rating_score_grid), expected)


def test_product_profiles_average_review_metrics(shop):
    metric_cols = ["rating", "sentiment_score", "enhanced_rating"]
    expected = [
        (product, shop.titles[product], len(rows), *rows[metric_cols].mean())
        for product, rows in shop.scored.groupby("parent_asin")
    ]
    assert_same_rows(shop.trained_rows(sentiment.product_sentiment_profile), expected)


def test_mismatches_flag_high_confidence_scores_that_contradict_rating(shop):
    negative = shop.scored.query("rating >= 4 and sentiment_score < 0.1")
    positive = shop.scored.query("rating <= 2 and sentiment_score > 0.9")
    expected = pd.concat(
        [
            negative.assign(mismatch="negative_text"),
            positive.assign(mismatch="positive_text"),
        ]
    )
    actual = shop.trained_frame(sentiment.rating_text_mismatches)
    assert_same_rows(actual.values.tolist(), expected[actual.columns].values.tolist())


def test_calibration_compares_scores_with_labels_on_test_split(shop):
    test = shop.scored[shop.scored.split == "test"]
    expected = [
        (
            int(score_bin),
            len(rows),
            rows.sentiment_score.mean(),
            (rows.rating >= 4).mean(),
        )
        for score_bin, rows in test.groupby(
            np.minimum(np.floor(test.sentiment_score * 10), 9)
        )
    ]
    assert_same_rows(shop.trained_rows(sentiment.sentiment_calibration), expected)


def test_feature_weights_reproduce_scores(sample):
    weights = {
        r.bucket: r.weight
        for r in sample.trained_rows(sentiment.sentiment_feature_weights)
    }
    intercept = sample.run().sentiment_model.intercept
    for row in sample.scored.itertuples():
        margin = sum(
            weights[bucket(token)] for token in tokens(row.text, sample.stop_words)
        )
        expected = (1 + math.tanh((intercept + margin) / 2)) / 2
        assert row.sentiment_score == pytest.approx(expected)


def test_top_term_is_most_frequent_token_in_each_hash_bucket(sample):
    counts = Counter(
        t for text in sample.reviews.text for t in tokens(text, sample.stop_words)
    )
    rarest_first = sorted(
        counts, key=lambda token: (-counts[token], token), reverse=True
    )
    rows = sample.trained_rows(sentiment.sentiment_feature_weights)
    top_terms = {row.bucket: row.top_term for row in rows if row.occurrences}
    assert top_terms == {bucket(token): token for token in rarest_first}
    assert top_terms[bucket("")] == ""


def test_monthly_drift_report_matches_reference(shop):
    def histogram(rows):
        bins = np.minimum(np.floor(rows.sentiment_score * 10), 9).astype(int)
        return np.bincount(bins, minlength=10)

    test = shop.scored[shop.scored.split == "test"]
    baseline = (histogram(test).tolist(), auc(test.rating, test.sentiment_score))
    month_expr = "date_trunc('month', received_at)::DATE"
    months = dict(
        shop.sql(f"WITH {ARRIVALS_CTE} SELECT review_id, {month_expr} FROM arrivals")
    )
    reviews = shop.trained_frame(sentiment.score_new_reviews).query(
        "rating <= 2 or rating >= 4"
    )
    actual = {
        row.month_start: row
        for row in shop.trained_rows(sentiment.sentiment_drift_report)
    }
    assert set(actual) == set(reviews.review_id.map(months))
    for month, rows in reviews.groupby(reviews.review_id.map(months)):
        p, q = ((histogram(subset) + 1) / (len(subset) + 10) for subset in (rows, test))
        metrics = (
            month,
            len(rows),
            (rows.rating >= 4).mean(),
            histogram(rows).tolist(),
        )
        expected = (*metrics, *baseline, ((p - q) * np.log(p / q)).sum())
        assert_same_rows([actual[month][:4] + actual[month][5:]], [expected])
        assert actual[month].auc == pytest.approx(
            auc(rows.rating, rows.sentiment_score), abs=0.002
        )
