"""Top-k recommendations. Products a user has reviewed in ``history`` are not recommended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.numeric import score_sort_key, share
from starblend.functions.ratings import clip_to_stars
from starblend.models.factorization import FactorModel
from starblend.models.matrix import PAIR, USER
from starblend.operators.joins import (
    FactTable,
    prefilter_by_keys,
    prefilter_by_keys_or_bitmap,
)
from starblend.operators.ranking import sample_rows, top_per_group
from starblend.operators.unseen import first_unseen
from starblend.operators.vector_search import top_k_matches, explode_matches
from starblend.reporting import log_metrics
from starblend.settings import DEFAULT_LIST_LENGTH, require_count
from starblend.sources.scratch import COMPRESSION_CODEC, materialize

SHORTLIST_LENGTH = 100


def predicted_rating() -> Column:
    """Clip ``prediction`` to the star scale for display. Ranking uses the unclipped value."""
    return clip_to_stars(F.col("prediction")).alias("predicted_rating")


def _prefilter_history_by_users(users: DataFrame, history: DataFrame) -> DataFrame:
    """Return a superset of these users' reviewed pairs; small user sets shuffle only their own."""
    return prefilter_by_keys(history.select(*PAIR), users, "user_id")


def prefilter_history_by_pairs(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return distinct reviewed pairs, dropping most of those not in ``pairs`` before shuffling."""
    return prefilter_by_keys_or_bitmap(history.select(*PAIR), pairs, *PAIR).distinct()


def _explode_matches(matches: DataFrame) -> DataFrame:
    exploded = explode_matches(matches, "user_id", "product_id", "prediction")
    return exploded.select("*", predicted_rating())


def recommend_top_products(
    model: FactorModel, users: DataFrame, history: DataFrame, count: int
) -> DataFrame:
    """Run ``top_k_matches`` over the full catalog for the ``users`` known to the model."""
    vectors = model.users.join(users, "user_id", "left_semi")
    return top_k_matches(
        vectors, model.products, _prefilter_history_by_users(users, history), count
    )


def recommend(
    model: FactorModel,
    users: DataFrame,
    history: DataFrame,
    count: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return each user's top unreviewed products, one per row. Cold-start users are omitted."""
    return _explode_matches(recommend_top_products(model, users, history, count))


def _favourites(
    model: FactorModel,
    history: DataFrame,
    count: int,
    scouts: int,
    depth: int,
    miss_rate: float,
) -> DataFrame:
    """Materialize candidate product vectors from the recommendations for a random user sample.

    The sample starts at ``scouts`` users and grows as needed to meet ``miss_rate``. A product
    retrieved for only one sampled user would have been missed without that user, so the share of
    such top-``count`` recommendations is a leave-one-out estimate of the miss rate for other users.
    """
    while True:
        user_sample = materialize(sample_rows(model.users, "user_id", scouts), "scouts")
        users = user_sample.select("user_id")
        reviewed = prefilter_by_keys_or_bitmap(history, user_sample, "user_id")
        sample_recs = recommend(
            model.with_vectors(USER, user_sample), users, reviewed, count * depth
        )
        product_counts = sample_recs.groupBy(
            F.col("product_id").alias("parent_asin")
        ).agg(
            F.count("*").alias("finders"),
            F.count_if(F.col("rank") <= count).alias("picks"),
        )
        candidates = materialize(
            model.products.join(product_counts, "parent_asin"), "favourites"
        )
        singleton_count = F.sum(F.when(F.col("finders") == 1, F.col("picks")))
        estimated_miss_rate = candidates.agg(
            share(singleton_count, F.sum("picks"))
        ).first()[0]
        # Rule of three: up to 3 / scouts of all users may have preferences absent from the sample.
        if (
            min(estimated_miss_rate + 3 / scouts, 1) <= miss_rate
            or user_sample.count() < scouts
        ):
            log_metrics(
                "approximate search",
                scouts=scouts,
                estimated_miss_rate=estimated_miss_rate,
            )
            return candidates.select("parent_asin", "factors")
        scouts *= 4


def recommend_approximately(
    model: FactorModel,
    history: DataFrame,
    count: int = DEFAULT_LIST_LENGTH,
    scouts: int = 2000,
    depth: int = 4,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return approximate top products for every user in the model, using a small candidate set.

    Few products rank highly for any user. Candidates come from an exact top ``count * depth``
    search for a random sample of ``scouts`` users. The sample grows until the candidates miss at
    most an estimated ``miss_rate`` of the exact recommendations. All users are then scored against
    the candidates. Users with fewer than ``count`` unreviewed candidates fall back to exact search.
    """
    require_count("scouts", scouts)
    candidates = _favourites(model, history, count, scouts, depth, miss_rate)
    matches = top_k_matches(model.users, candidates, history.select(*PAIR), count)
    is_full = F.size("matches") == count
    fallback_users = matches.where(~is_full).select(F.col("query_id").alias("user_id"))
    if not fallback_users.isEmpty():
        fallback_users = materialize(fallback_users, "exhausted")
        vectors, reviewed = (
            prefilter_by_keys_or_bitmap(df, fallback_users, "user_id")
            for df in (model.users, history)
        )
        exact_matches = recommend_top_products(
            model.with_vectors(USER, vectors), fallback_users, reviewed, count
        )
        matches = matches.where(is_full).unionByName(exact_matches)
    return _explode_matches(matches)


def recommend_users_for_products(
    model: FactorModel, history: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top users by prediction for each product in the model, excluding its reviewers."""
    reviewed = history.select("parent_asin", "user_id")
    matches = top_k_matches(model.products, model.users, reviewed, count)
    exploded = explode_matches(matches, "parent_asin", "user_id", "prediction")
    return exploded.select("*", predicted_rating())


def _first_unreviewed(
    users: DataFrame,
    products: DataFrame,
    order: list[Column],
    history: DataFrame,
    count: int,
) -> DataFrame:
    seen = materialize(
        prefilter_by_keys_or_bitmap(history.select(*PAIR), users, "user_id").distinct(),
        "seen",
        COMPRESSION_CODEC,
    )
    return first_unseen(users, products, [*order, "parent_asin"], seen, count)


def get_unreviewed_products(
    users: DataFrame, history: DataFrame, count: int = SHORTLIST_LENGTH
) -> DataFrame:
    """For each user, return the first ``count`` products by id that only others have reviewed."""
    return _first_unreviewed(
        users, history.select("parent_asin").distinct(), [], history, count
    )


def recommend_most_reviewed(
    users: DataFrame, history: DataFrame, count: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Recommend the most reviewed products that each user has not yet reviewed."""
    products = history.groupBy("parent_asin").agg(F.count("*").alias("review_count"))
    recs = _first_unreviewed(users, products, [F.desc("review_count")], history, count)
    return recs.select("user_id", "rank", F.col("parent_asin").alias("product_id"))


def compute_damped_means(reviews: DataFrame, prior_reviews: int = 10) -> DataFrame:
    """Compute each product's Bayesian average rating as ``score``.

    Adding ``prior_reviews`` pseudo-reviews at the global mean prevents a single high rating from
    ranking a product first.
    """
    global_mean = reviews.agg(F.avg("rating")).first()[0] or 0.0
    score = (F.sum("rating") + prior_reviews * global_mean) / (
        F.count("*") + prior_reviews
    )
    return reviews.groupBy("parent_asin").agg(score.alias("score"))


def recommend_by_score(
    users: DataFrame,
    products: DataFrame,
    history: DataFrame,
    count: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return each user's top unreviewed ``products`` by ``score``."""
    return _first_unreviewed(
        users, products, [score_sort_key("score").desc()], history, count
    )


def recommend_with_fallback(
    model: FactorModel,
    users: DataFrame,
    history: DataFrame,
    count: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Recommend from the model, falling back to the most reviewed products for cold-start users."""
    model_recs = recommend(model, users, history, count).withColumn(
        "source", F.lit("model")
    )
    cold_start_users = materialize(
        users.join(model.users, "user_id", "left_anti"), "untrained"
    )
    popular_recs = recommend_most_reviewed(cold_start_users, history, count).withColumn(
        "source", F.lit("popular")
    )
    recs = model_recs.unionByName(popular_recs, allowMissingColumns=True)
    return recs.select("user_id", "rank", "product_id", "source", "predicted_rating")


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add predictions to distinct user-product rows, dropping cold-start users and products."""
    predictions = model.predict(FactTable(pairs, pairs.columns, costly=True))
    return predictions.where(F.isnotnull("prediction")).select("*", predicted_rating())


def score_offers(
    model: FactorModel, offers: DataFrame, history: DataFrame
) -> DataFrame:
    """Score the user-product pairs in ``offers`` and add an ``already_reviewed`` flag."""
    scored = score_pairs(model, offers.select(*PAIR).dropna().distinct())
    reviewed = prefilter_history_by_pairs(offers, history).withColumn(
        "already_reviewed", F.lit(True)
    )
    flagged = scored.join(reviewed, PAIR, "left").fillna(
        False, subset=["already_reviewed"]
    )
    return flagged.select(*PAIR, "already_reviewed", "prediction", "predicted_rating")


def top_candidates_per_group(
    model: FactorModel, candidates: DataFrame, group: list[str], count: int
) -> DataFrame:
    """Return the top ``count`` candidates per group by prediction. Expects distinct candidates."""
    scored = score_pairs(model, candidates.select(*group, "parent_asin"))
    ranked = top_per_group(scored, group, [F.desc("prediction"), "parent_asin"], count)
    return ranked.select(
        *group, "rank", "parent_asin", "prediction", "predicted_rating"
    )


def rerank_offers(
    model: FactorModel,
    offers: DataFrame,
    history: DataFrame,
    count: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the top unreviewed offers for each user and placement."""
    unreviewed = (
        offers.dropna()
        .distinct()
        .join(prefilter_history_by_pairs(offers, history), PAIR, "left_anti")
    )
    return top_candidates_per_group(model, unreviewed, ["user_id", "placement"], count)


def fold_in(
    model: FactorModel, ratings: DataFrame, count: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Compute user factors and recommendations while holding product factors fixed.

    ``ratings`` must be materialized and contain enhanced ratings.
    """
    user_factors = materialize(model.solve(USER, FactTable(ratings)), "folded-in")
    vectors = user_factors.select("user_id", "factors")
    matches = top_k_matches(vectors, model.products, ratings.select(*PAIR), count)
    return (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("review_count"))
        .join(user_factors, "user_id", "left")
        .join(matches.toDF("user_id", "matches"), "user_id", "left")
        .select(
            "user_id",
            "review_count",
            F.coalesce("observations", F.lit(0)).alias("usable_ratings"),
            "factors",
            F.coalesce("matches.id", F.array()).alias("product_ids"),
            clip_to_stars(F.get("matches", 0)["score"]).alias("top_rating"),
        )
    )
