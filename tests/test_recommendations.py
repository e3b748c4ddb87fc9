"""Test each recommendation query against brute-force scoring with the same factors."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starblend import FactorSettings
from starblend.analytics.recommendations import recommend_approximately
from starblend.analytics.similarity import find_neighbors_by_factors
from starblend.models.factorization import FactorModel
from starblend.queries import recommendations, sentiment, similarity, streams
from starblend.sources.tables import StoredTable
from tests.brute_force import assert_same_rows, top_k, clip, ridge_non_negative


def answers(shop):
    """Yield each distinct request with its expected list length, status and ranked products."""
    query = "SELECT DISTINCT request_id, user_id, num_recommendations FROM rec_requests"
    for request_id, user, requested_length in shop.sql(query):
        length = 5 if requested_length is None else requested_length
        status = "ok" if user in shop.reviewed else "unknown_user"
        status = status if 1 <= length <= 10 else "invalid"
        yield request_id, user, length, status, (
            shop.ranked(user, length) if status == "ok" else []
        )


def test_batch_requests_are_served_exactly_once(shop):
    expected = []
    for request, user, _, status, ranked in answers(shop):
        expected += [
            (
                request,
                rank,
                user,
                status,
                key,
                shop.titles[key],
                score,
                shop.product_sentiment[key],
            )
            for rank, key, score in ranked
        ] or [(request, 0, user, status, None, None, None, None)]
    assert_same_rows(
        shop.trained_rows(recommendations.serve_recommendation_requests), expected
    )


def test_streaming_requests_are_served_exactly_once(shop):
    expected = [
        (*request, [key for _, key, _ in ranked], [score for *_, score in ranked])
        for *request, ranked in answers(shop)
    ]
    assert_same_rows(shop.trained_rows(streams.stream_serve_requests), expected)


def test_recommend_for_serves_known_users_and_skips_unknown_users(odd):
    actual = odd.run().recommend_for(["u1", "", "nobody"], count=2)
    expected = [(user, *entry) for user in ("u1", "") for entry in odd.ranked(user, 2)]
    assert_same_rows(
        actual.drop("product_title", "sentiment_score").collect(), expected
    )


def test_popularity_fallback_covers_all_users(shop):
    requesters = {user for (user,) in shop.sql("SELECT user_id FROM rec_requests")} - {
        None
    }
    expected = []
    for user in requesters | set(shop.reviewed):
        if user in shop.user_factors:
            ranked = shop.ranked(user)
            expected += [
                (user, rank, key, "model", score) for rank, key, score in ranked
            ]
        else:
            popular = enumerate(shop.popular(user), start=1)
            expected += [(user, rank, key, "popular", None) for rank, key in popular]
    assert_same_rows(
        shop.trained_rows(recommendations.recommend_with_fallback), expected
    )


def ranked_rows(group, matches):
    return [
        (*group, rank, key, score, clip(score))
        for rank, (key, score) in enumerate(matches, 1)
    ]


def top_unreviewed_products(shop, user, products):
    factors = {
        key: shop.product_factors[key]
        for key in products
        if key in shop.product_factors
    }
    if user not in shop.user_factors:
        return []
    return top_k(shop.user_factors[user], factors, shop.reviewed[user], 5)


def test_candidate_pairs_are_scored(shop):
    expected = [
        (user, product, product in shop.reviewed[user], prediction, clip(prediction))
        for user, product in shop.sql(
            "SELECT DISTINCT user_id, parent_asin FROM candidate_pairs"
        )
        if (prediction := shop.prediction(user, product)) is not None
    ]
    assert_same_rows(shop.trained_rows(recommendations.score_candidate_pairs), expected)


def test_candidates_are_reranked_per_placement(shop):
    candidates = shop.sql(
        "SELECT user_id, placement, list(parent_asin) FROM candidate_pairs "
        "WHERE placement IS NOT NULL GROUP BY 1, 2"
    )
    expected = []
    for user, placement, products in candidates:
        expected += ranked_rows(
            (user, placement), top_unreviewed_products(shop, user, products)
        )
    assert_same_rows(shop.trained_rows(recommendations.rerank_candidates), expected)


@pytest.mark.parametrize("length", [8, None])
def test_shortlist_limits_candidates_only_when_length_is_set(shop, length):
    expected = []
    for (user,) in shop.sql("SELECT DISTINCT user_id FROM rec_requests"):
        shortlist = sorted(set(shop.by_popularity) - shop.reviewed.get(user, set()))[
            :length
        ]
        expected += ranked_rows((user,), top_unreviewed_products(shop, user, shortlist))
    actual = shop.trained_rows(
        recommendations.shortlist_recommendations, shortlist_length=length
    )
    assert_same_rows(actual, expected)


def test_audiences_contain_top_scoring_users_per_product(shop):
    expected = []
    for product, reviewers in shop.reviews.groupby("parent_asin").user_id:
        if product in shop.product_factors:
            matches = top_k(
                shop.product_factors[product], shop.user_factors, set(reviewers), 10
            )
            expected += ranked_rows((product,), matches)
    assert_same_rows(shop.trained_rows(recommendations.product_audiences), expected)


def validate_and_measure_recall(shop, rows):
    """Validate list lengths, product eligibility and scores, then return recall@5."""
    recs_by_user = defaultdict(list)
    for row in sorted(rows):
        assert row.product_id not in shop.reviewed[row.user_id]
        assert row.prediction == shop.prediction(row.user_id, row.product_id)
        recs_by_user[row.user_id].append((-row.prediction, row.product_id))
    for user in shop.user_factors:
        assert recs_by_user[user] == sorted(set(recs_by_user[user]))
        assert len(recs_by_user[user]) == len(shop.ranked(user))
    hits = [row.prediction >= shop.lists[row.user_id][:5][-1][1] for row in rows]
    return sum(hits) / len(hits) if hits else 1.0


def test_approximate_recommendations_have_high_recall_and_persist_factors(
    shop, tmp_path
):
    rows = shop.trained_rows(
        recommendations.approx_top_recommendations, output_dir=str(tmp_path)
    )
    assert validate_and_measure_recall(shop, rows) >= 0.9
    factors_df = StoredTable(shop.spark, str(tmp_path)).read()
    assert factors_df.count() == len(shop.user_factors) + len(shop.product_factors)


def test_small_user_sample_achieves_high_recall(sample):
    run = sample.run()
    rows = recommend_approximately(run.model, run.scored, scouts=50).collect()
    assert validate_and_measure_recall(sample, rows) >= 0.99


def test_lists_are_backfilled_when_candidates_are_exhausted(odd):
    run = odd.run()
    rows = recommend_approximately(
        run.model, run.scored, scouts=1, depth=1, miss_rate=1
    ).collect()
    assert validate_and_measure_recall(odd, rows) > 0


def test_new_user_fold_in_matches_exact_least_squares(shop):
    ratings = shop.trained_frame(sentiment.score_new_reviews)
    expected = []
    for user, rows in ratings[~ratings.user_id.isin(shop.reviewed)].groupby("user_id"):
        usable = rows[rows.parent_asin.isin(shop.product_factors)]
        vector, matches = None, []
        if len(usable):
            features = np.array(list(usable.parent_asin.map(shop.product_factors)))
            vector = ridge_non_negative(
                features, usable.enhanced_rating.to_numpy(), 0.2
            ).tolist()
            matches = top_k(vector, shop.product_factors, set(rows.parent_asin), 5)
        score = clip(matches[0][1]) if matches else None
        expected.append(
            (user, len(rows), len(usable), vector, [key for key, _ in matches], score)
        )
    assert_same_rows(shop.trained_rows(recommendations.fold_in_new_users), expected)


def test_factor_neighbors_have_highest_cosine_similarity(shop):
    normed = {
        product: np.array(vector) / np.linalg.norm(vector)
        for product, vector in shop.product_factors.items()
        if any(vector)
    }
    rows = shop.trained_rows(similarity.similar_products_by_factors)
    assert sorted(row.parent_asin for row in rows) == sorted(normed)
    for product, factors, neighbors, cosines in rows:
        expected = [
            cosine for _, cosine in top_k(normed[product], normed, {product}, 10)
        ]
        assert factors == shop.product_factors[product] and product not in neighbors
        assert cosines == pytest.approx(expected, abs=1e-6)
        assert cosines == pytest.approx(
            [normed[product] @ normed[other] for other in neighbors]
        )


def test_parallel_factor_vectors_skip_pairwise_comparison(spark):
    products = spark.range(200_000).selectExpr(
        "format_string('p%06d', id) AS parent_asin", "array(3D, 4D) AS factors"
    )
    neighbors = find_neighbors_by_factors(
        FactorModel(products, products, FactorSettings(rank=2)), 2
    )
    assert_same_rows(
        neighbors.groupBy(F.array_join("neighbor_ids", " ")).count().collect(),
        [("p000000 p000001", 199_998), ("p000000 p000002", 1), ("p000001 p000002", 1)],
    )


def first_ratings(shop):
    ranked = shop.scored.assign(rank=shop.scored.groupby("user_id").cumcount() + 1)
    return ranked[ranked["rank"] <= 3]


def test_history_returns_first_three_ratings_per_user(shop):
    actual = shop.trained_frame(recommendations.user_rating_history)
    assert_same_rows(
        actual.values.tolist(), first_ratings(shop)[actual.columns].values.tolist()
    )


def test_showcase_combines_history_with_recommendations(shop):
    rows = shop.trained_rows(
        recommendations.showcase_sample_users, num_recommendations=4
    )
    users = {row.user_id for row in rows}
    assert users <= set(shop.active) and len(users) == min(3, len(shop.active))
    expected = []
    for user in users:
        for row in first_ratings(shop).query("user_id == @user").itertuples():
            labels = (user[:20], row.review_id, row.parent_asin, row.parent_asin[:15])
            metrics = (row.rating, row.sentiment_score, row.enhanced_rating)
            expected.append((user, "history", row.rank, *labels, *metrics))
        for rank, key, score in shop.ranked(user, 4):
            labels = (user[:20], None, key, key[:15])
            metrics = (None, shop.product_sentiment[key], score)
            expected.append((user, "recommendation", rank, *labels, *metrics))
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("option", ["num_users", "num_recommendations"])
@pytest.mark.parametrize("value", [0, 11, True, 2.5])
def test_showcase_fails_fast_on_invalid_sizes(option, value):
    with pytest.raises(ValueError, match=option):
        recommendations.showcase_sample_users(None, "nowhere", **{option: value})
