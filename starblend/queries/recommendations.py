"""Product recommendations for users and target audiences for products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starblend.analytics import recommendations, serving
from starblend.analytics.catalog import product_titles, with_display_title
from starblend.operators.joins import lookup, prefilter_by_keys_or_bitmap
from starblend.operators.layout import repartition_if_small
from starblend.plans.run import Run
from starblend.queries.sql_parts import COMPLETE_CTE, DISPLAY_TITLE, TITLES_CTE
from starblend.settings import DEFAULT_LIST_LENGTH, MAX_LIST_LENGTH, require_count
from starblend.sources.inputs import Inputs
from starblend.sources.scratch import materialize, output_path
from starblend.sources.tables import StoredTable


def serve_recommendation_requests(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Serve a batch of requests, valid or not, each specifying a user and recommendation count."""
    run = Run(spark, data_dir, run_dir)
    requests = run.inputs.table(
        "rec_requests", "request_id", "user_id", "num_recommendations"
    )
    recs = serving.serving_lists(
        run.model, _known_requesting_users(run.inputs, run.scored), run.scored
    )
    responses = serving.build_responses(
        requests.distinct(), materialize(recs, "serving")
    )
    return serving.explode_responses(responses, run.product_facts)


def _known_requesting_users(inputs: Inputs, history: DataFrame) -> DataFrame:
    requesting_users = inputs.table("rec_requests", "user_id")
    known_users = prefilter_by_keys_or_bitmap(
        history.select("user_id"), requesting_users, "user_id"
    )
    return requesting_users.distinct().join(
        known_users.distinct(), "user_id", "left_semi"
    )


def showcase_sample_users(
    spark: SparkSession,
    data_dir: str,
    num_users: int = 3,
    num_recommendations: int = DEFAULT_LIST_LENGTH,
    run_dir: str | None = None,
) -> DataFrame:
    """Return sample history and recommendations for a few active users to spot-check a run."""
    require_count("num_users", num_users, high=serving.MAX_SHOWCASE_USERS)
    require_count("num_recommendations", num_recommendations, high=MAX_LIST_LENGTH)
    run = Run(spark, data_dir, run_dir)
    return serving.showcase(run.model, run.ratings, num_users, num_recommendations)


def user_rating_history(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return each user's first three ratings with their sentiment-adjusted values."""
    return serving.get_rating_history(Run(spark, data_dir, run_dir).ratings)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 unreviewed products for each known user with a request."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.ratings()
    candidates = recommendations.get_unreviewed_products(
        _known_requesting_users(inputs, ratings), ratings
    )
    return candidates.withColumnRenamed("rank", "position")


UNREVIEWED_PRODUCTS_SQL = f"""
WITH {COMPLETE_CTE}, unreviewed AS (
    SELECT user_id, parent_asin
    FROM (SELECT user_id FROM rec_requests INTERSECT SELECT user_id FROM complete),
         (SELECT DISTINCT parent_asin FROM complete)
    EXCEPT SELECT user_id, parent_asin FROM complete)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY parent_asin)::INT AS position,
       parent_asin
FROM unreviewed QUALIFY position <= 100
"""


def shortlist_recommendations(
    spark: SparkSession,
    data_dir: str,
    shortlist_length: int | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Recommend five products to each known user with a request.

    Searches the full catalog by default. If ``shortlist_length`` is set, only that many candidates
    are scored per user, selected as in ``unrated_candidates``.
    """
    run = Run(spark, data_dir, run_dir)
    users = _known_requesting_users(run.inputs, run.scored)
    if shortlist_length is None:
        recs = recommendations.recommend(run.model, users, run.scored)
        return recs.withColumnRenamed("product_id", "parent_asin")
    candidates = recommendations.get_unreviewed_products(
        users, run.scored, shortlist_length
    )
    return recommendations.top_candidates_per_group(
        run.model, candidates, ["user_id"], DEFAULT_LIST_LENGTH
    )


def score_candidate_pairs(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Predict ratings for candidate user-product pairs."""
    run = Run(spark, data_dir, run_dir)
    candidates = run.inputs.table("candidate_pairs", "user_id", "parent_asin")
    return recommendations.score_offers(run.model, candidates, run.scored)


def rerank_candidates(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return the top five candidate products for each user and placement."""
    run = Run(spark, data_dir, run_dir)
    candidates = run.inputs.table("candidate_pairs")
    return recommendations.rerank_offers(run.model, candidates, run.scored)


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Recommend to every known or requesting user, falling back to the most reviewed products."""
    run = Run(spark, data_dir, run_dir)
    requesting_users = run.inputs.table("rec_requests", "user_id").dropna()
    users = run.scored.select("user_id").unionByName(requesting_users).distinct()
    return recommendations.recommend_with_fallback(run.model, users, run.scored)


def popular_unrated_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five unreviewed products by damped mean rating, as a baseline."""
    inputs = Inputs(spark, data_dir)
    titles = product_titles(inputs.catalog())
    ratings = inputs.ratings()
    products = with_display_title(recommendations.compute_damped_means(ratings), titles)
    recs = recommendations.recommend_by_score(
        ratings.select("user_id").distinct(), products, ratings
    )
    renamed_recs = recs.withColumnRenamed("parent_asin", "product_id")
    return renamed_recs.select(
        "user_id", "rank", "product_id", "product_title", "score"
    )


BEST_RATED_UNREVIEWED_SQL = f"""
WITH {COMPLETE_CTE}, {TITLES_CTE}, products AS (
    SELECT parent_asin,
           (sum(rating) + 10 * (SELECT avg(rating) FROM complete)) / (count(*) + 10) AS score
    FROM complete GROUP BY parent_asin
), pairs AS (SELECT * FROM (SELECT DISTINCT user_id FROM complete), products),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, parent_asin)::INT AS rank
    FROM pairs ANTI JOIN complete USING (user_id, parent_asin) QUALIFY rank <= 5)
SELECT user_id, rank, parent_asin AS product_id, {DISPLAY_TITLE}, score
FROM lists LEFT JOIN titles USING (parent_asin)
"""


def approx_top_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Write the model's factors and return the approximate top five products per trained user."""
    run = Run(spark, data_dir, run_dir)
    StoredTable(spark, output_path(spark, output_dir, "factors")).replace(
        run.model.to_table()
    )
    return recommendations.recommend_approximately(run.model, run.scored)


def product_audiences(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return each product's top 10 users by predicted rating, excluding its existing reviewers."""
    run = Run(spark, data_dir, run_dir)
    return recommendations.recommend_users_for_products(run.model, run.scored)


def fold_in_new_users(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Recommend to users who first appear in the new reviews, without retraining."""
    run = Run(spark, data_dir, run_dir)
    new_reviews = run.inputs.deliveries()
    known_users = {
        "user_id": prefilter_by_keys_or_bitmap(
            run.scored.select("user_id"), new_reviews, "user_id"
        ).distinct()
    }
    scored_new_reviews = run.score_new(repartition_if_small(new_reviews))
    new_user_ratings = lookup(scored_new_reviews, known_users, "left_anti", costly=True)
    return recommendations.fold_in(
        run.model, materialize(new_user_ratings, "newcomer-ratings")
    )
