"""Test the shuffle volume of model serving jobs when no table is small enough to broadcast."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starblend import FactorSettings
from starblend.analytics import list_quality, recommendations
from starblend.models.factorization import FactorModel
from starblend.operators.joins import FactTable, prefilter_by_keys_or_bitmap
from starblend.operators.vector_search import top_k_matches
from starblend.queries import recommendations as queries
from starblend.sources.scratch import materialize
from starblend.streaming.recommender import serving_job

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture(scope="module")
def history(spark):
    """Return a synthetic rating history: 5,000 users with four ratings each over 200 products."""
    df = spark.range(20_000).selectExpr(
        "id AS review_id",
        "int(id % 5000) AS user_index",
        "int(pmod(hash(user_index), 50) + id DIV 5000 * 50) AS product_index",
        "sha2(string(user_index), 512) AS user_id",
        "string(product_index) AS parent_asin",
        "5D AS rating",
    )
    return materialize(df, "history")


@pytest.fixture
def passes(history, shuffled_bytes):
    """Return a callable that measures the shuffle volume since the previous measurement.

    The result is relative to one full shuffle of the history's user-product pairs.
    """
    pairs = history.select("user_id", "parent_asin").repartition(8, "user_id")
    pairs.collect()
    full_shuffle_bytes = shuffled_bytes()
    return lambda: shuffled_bytes() / full_shuffle_bytes


def random_model(ratings, rank=2):
    def make_factors(key):
        factors = F.array(
            *(F.abs(F.xxhash64(key, F.lit(n)) / 2.0**63) for n in range(rank))
        )
        return materialize(
            ratings.select(key).distinct().withColumn("factors", factors), "vectors"
        )

    return FactorModel(
        make_factors("user_id"), make_factors("parent_asin"), FactorSettings(rank=rank)
    )


def test_predict_does_not_shuffle_user_vector_per_rating(history, shuffled_bytes):
    model = random_model(history, rank=40)
    shuffled_bytes()
    scored_df = model.predict(
        FactTable(history.select("review_id", "user_id", "parent_asin"))
    )
    predictions = scored_df.select("prediction")
    assert sum(row.prediction > 0 for row in predictions.collect()) == 20_000
    assert shuffled_bytes() < 9_500_000


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id % 100000 AS key")
    keys_df = spark.range(-5000, 5000).selectExpr("int(nullif(id, -1)) AS key")
    retained_keys = [
        key for (key,) in prefilter_by_keys_or_bitmap(df, keys_df, "key").collect()
    ]
    assert sorted(key for key in retained_keys if key < 5000) == sorted(
        [*range(5000)] * 2
    )
    assert len(retained_keys) < 10_100


def test_only_requesting_users_are_looked_up(history, passes):
    requests = history.where("review_id < 20").selectExpr(
        "IF(review_id < 5, '?', user_id) user_id"
    )
    users = queries._known_requesting_users(
        SimpleNamespace(table=lambda *args: requests), history
    )
    assert len(users.collect()) == 15 and passes() < 0.2


@pytest.fixture(scope="module")
def offered(history):
    """Return a ten-user model and offers built by cross joining its users and products."""
    model = random_model(history.where("user_index < 10"))
    pairs = model.users.select("user_id").crossJoin(
        model.products.select("parent_asin")
    )
    return model, materialize(
        pairs.withColumn("placement", F.lit("home")).coalesce(1), "offers"
    )


def test_rerank_offers_shuffles_only_matching_history(history, offered, passes):
    model, offers = offered
    ranked_df = recommendations.rerank_offers(model, offers, history, count=200)
    assert len(ranked_df.collect()) == offers.count() - 40 and passes() < 0.2


def test_score_offers_shuffles_only_matching_history(history, offered, passes):
    scored_df = recommendations.score_offers(*offered, history)
    assert (
        sum(row.already_reviewed for row in scored_df.collect()) == 40
        and passes() < 0.2
    )


def test_future_positives_shuffle_only_matching_history(history, offered, passes):
    future_df = offered[1].withColumn("rating", F.lit(5.0))
    positives_df = list_quality.get_future_positives(history, future_df)
    assert len(positives_df.collect()) == future_df.count() - 40 and passes() < 0.2


def test_request_batch_shuffles_only_lists_of_requesting_users(
    spark, history, passes, tmp_path
):
    first_ratings = history.where("review_id < 5000")
    df = first_ratings.selectExpr(
        "user_id", "array(struct(parent_asin id, rating score)) matches"
    )
    columns = ("review_id AS request_id", "user_id", "1 AS num_recommendations")
    requests = history.where("review_id < 10").selectExpr(*columns)
    requests.write.parquet(f"{tmp_path}/feed")
    request_stream = spark.readStream.schema(requests.schema).parquet(
        f"{tmp_path}/feed"
    )
    responses = serving_job(request_stream, df, f"{tmp_path}/answers").catch_up()
    assert [row.status for row in responses.collect()] == ["ok"] * 10 and passes() < 0.1


def test_new_users_are_detected_without_shuffling_all_users(
    spark, history, passes, monkeypatch
):
    user_id = F.expr("IF(review_id < 5, 'newcomer', user_id)")
    new_reviews = history.where("review_id < 20").withColumn("user_id", user_id)
    inputs = SimpleNamespace(deliveries=lambda: new_reviews)
    run = SimpleNamespace(
        inputs=inputs, scored=history, score_new=lambda df: df, model=None
    )
    monkeypatch.setattr(queries, "Run", lambda *args: run)
    monkeypatch.setattr(recommendations, "fold_in", lambda model, ratings: ratings)
    ratings = queries.fold_in_new_users(spark, "data")
    assert [row.user_id for row in ratings.collect()] == [
        "newcomer"
    ] * 5 and passes() < 0.2


def test_vector_search_shuffles_reviewed_pairs_once(history, offered, passes):
    model = offered[0].with_vectors("product", random_model(history).products)
    passes()
    recs = recommendations.recommend(
        model, model.users.select("user_id"), history, count=200
    )
    assert len(recs.collect()) == 10 * 196 and passes() < 1.3


def test_popular_recommendations_shuffle_only_target_user_history(
    history, offered, passes
):
    recs = recommendations.recommend_most_reviewed(
        offered[0].users.select("user_id"), history, count=200
    )
    assert len(recs.collect()) == 10 * 196 and passes() < 0.2


def test_candidate_generation_shuffles_only_sampled_user_vectors_and_history(
    history, passes
):
    model = random_model(history)
    passes()
    candidates = recommendations._favourites(
        model, history, 5, scouts=10, depth=4, miss_rate=1
    )
    assert len(candidates.collect()) >= 20 and passes() < 0.2


def test_incomplete_list_is_backfilled_without_reshuffling_all_users(
    history, passes, monkeypatch
):
    rare_df = history.where("review_id = 0").withColumn("parent_asin", F.lit("rare"))
    reviews = history.unionByName(rare_df)
    model = random_model(reviews)
    candidates = model.products.where("parent_asin = 'rare'")
    monkeypatch.setattr(recommendations, "_favourites", lambda *args: candidates)
    passes()
    rows = recommendations.recommend_approximately(model, reviews, count=1).collect()
    assert [row.user_id for row in rows if row.product_id != "rare"] == [
        rare_df.first().user_id
    ]
    assert len(rows) == 5000 and passes() < 0.5


def test_search_over_small_catalog_does_not_materialize_query_vectors(
    spark, history, offered
):
    model = offered[0]
    reviewed_pairs = history.select("user_id", "parent_asin")
    matches = top_k_matches(model.users, model.products, reviewed_pairs, 5)
    assert spark.read.parquet(*matches.inputFiles()).columns == ["query_id", "matches"]
