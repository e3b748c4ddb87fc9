"""Serve recommendation requests and format the results for display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.analytics.overview import active_users
from starblend.analytics.recommendations import recommend_top_products, recommend
from starblend.analytics.sentiment import build_product_profiles
from starblend.functions.ratings import clip_to_stars
from starblend.models.factorization import FactorModel
from starblend.operators.joins import lookup
from starblend.operators.ranking import top_per_group
from starblend.settings import DEFAULT_LIST_LENGTH, MAX_LIST_LENGTH, require_count
from starblend.sources.scratch import materialize

MAX_SHOWCASE_USERS = 10
# Display limits: reviews per user, and characters per user id and product id.
HISTORY_LENGTH = 3
USER_LABEL_LENGTH = 20
PRODUCT_LABEL_LENGTH = 15


def with_product_metadata(
    df: DataFrame, metadata: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Left join metadata keyed by ``parent_asin`` onto rows with a skewed ``product_id``."""
    dimension = {"product_id": metadata.withColumnRenamed("parent_asin", "product_id")}
    return lookup(df, dimension, "left", row_key=row_key, costly=True)


def serving_lists(
    model: FactorModel, known_users: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each known user's maximum-length recommendation list as ``matches``.

    The list is empty for users the model was not trained on. Every response is a prefix of it,
    so results are consistent across a user's requests.
    """
    matches = recommend_top_products(model, known_users, history, MAX_LIST_LENGTH).toDF(
        "user_id", "matches"
    )
    user_matches = known_users.select("user_id").join(matches, "user_id", "left")
    return user_matches.withColumn("matches", F.coalesce("matches", F.array()))


def build_responses(requests: DataFrame, user_matches: DataFrame) -> DataFrame:
    """Return the status and recommended products for each distinct request.

    Invalid requests are flagged in ``status`` and do not affect other requests.
    """
    length = F.coalesce("num_recommendations", F.lit(DEFAULT_LIST_LENGTH))
    status = (
        F.when(~length.between(1, MAX_LIST_LENGTH), "invalid")
        .when(F.isnull("matches"), "unknown_user")
        .otherwise("ok")
    )
    top_matches = F.when(status == "ok", F.slice("matches", 1, length)).otherwise(
        F.array()
    )
    return lookup(
        requests, {"user_id": user_matches}, "left", row_key=["request_id"]
    ).select(
        "request_id",
        "user_id",
        length.alias("list_length"),
        status.alias("status"),
        top_matches["id"].alias("product_ids"),
        F.transform(top_matches["score"], clip_to_stars).alias("predicted_ratings"),
    )


def explode_responses(responses: DataFrame, product_metadata: DataFrame) -> DataFrame:
    """Explode responses into one row per recommended product and join its metadata.

    A response with no products produces a single row with rank 0.
    """
    exploded = responses.select(
        "*", F.posexplode_outer("product_ids").alias("offset", "product_id")
    )
    ranked = exploded.withColumns(
        {
            "rank": F.coalesce(F.col("offset") + 1, F.lit(0)),
            "predicted_rating": F.get("predicted_ratings", "offset"),
        }
    )
    base_columns = ["request_id", "rank", "user_id", "status", "product_id"]
    rows = ranked.select(*base_columns, "predicted_rating")
    enriched = with_product_metadata(rows, product_metadata, ["request_id"])
    return enriched.select(
        *base_columns, "product_title", "predicted_rating", "sentiment_score"
    )


def get_rating_history(ratings: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's first ``length`` enhanced ratings, ranked in source order."""
    columns = [
        "review_id",
        "parent_asin",
        "rating",
        "sentiment_score",
        "enhanced_rating",
    ]
    first_ratings = top_per_group(ratings, ["user_id"], ["review_id"], length)
    return first_ratings.select("user_id", "rank", *columns)


def showcase(
    model: FactorModel, ratings: DataFrame, num_users: int, count: int
) -> DataFrame:
    """Return history and recommendations for a reproducible random sample of active users."""
    require_count("num_users", num_users, high=MAX_SHOWCASE_USERS)
    shuffled = (
        active_users(ratings)
        .select("user_id")
        .orderBy(F.xxhash64("user_id"), "user_id")
    )
    users = materialize(shuffled.limit(num_users), "showcase-users")
    history = (
        get_rating_history(ratings.join(F.broadcast(users), "user_id", "left_semi"))
        .withColumnsRenamed(
            {"parent_asin": "product_id", "enhanced_rating": "final_rating"}
        )
        .withColumn("section", F.lit("history"))
    )
    top_products = recommend(model, users, ratings, count)
    recommendations = (
        with_product_metadata(
            top_products, build_product_profiles(ratings), ["user_id"]
        )
        .withColumnRenamed("predicted_rating", "final_rating")
        .withColumn("section", F.lit("recommendation"))
    )
    return history.unionByName(recommendations, allowMissingColumns=True).select(
        "user_id",
        "section",
        F.col("rank").alias("position"),
        F.substring("user_id", 1, USER_LABEL_LENGTH).alias("user_label"),
        "review_id",
        "product_id",
        F.substring("product_id", 1, PRODUCT_LABEL_LENGTH).alias("product_label"),
        "rating",
        "sentiment_score",
        "final_rating",
    )
