"""Product and user similarity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.functions.numeric import score_sort_key, is_finite, norm
from starblend.functions.ratings import is_positive
from starblend.models.factorization import FactorModel
from starblend.models.matrix import PAIR
from starblend.operators.cooccurrence import symmetrize_pairs, repeated_cooccurrences
from starblend.operators.joins import lookup
from starblend.operators.ranking import top_per_group
from starblend.operators.set_similarity import similar_sets
from starblend.operators.vector_search import top_k_matches
from starblend.settings import DEFAULT_LIST_LENGTH, MIN_ACTIVE_REVIEWS
from starblend.sources.scratch import materialize, stores_only_result

NEIGHBORS = 10
# Factors are trained in single precision, so cosines closer than this count as equal.
COSINE_RESOLUTION = 5e-7


def mean_ratings(reviews: DataFrame) -> DataFrame:
    """Materialize the mean ``rating`` and the ``review_count`` per user and product."""
    means = reviews.groupBy(*PAIR).agg(
        F.avg("rating").alias("rating"), F.count("*").alias("review_count")
    )
    return materialize(means, "mean-ratings")


@stores_only_result
def neighbors_by_ratings(ratings: DataFrame, count: int = NEIGHBORS) -> DataFrame:
    """Find each product's nearest neighbors by cosine similarity of ``mean_ratings``.

    Only product pairs with at least two users in common are considered.
    """
    norms = (
        ratings.groupBy("parent_asin")
        .agg(
            F.sqrt(F.sum(F.col("rating") ** 2)).alias("norm"),
            F.count("*").alias("users"),
        )
        .where((F.col("users") > 1) & (F.col("norm") > 0) & is_finite(F.col("norm")))
    )
    normalized = lookup(ratings, {"parent_asin": norms}, row_key=PAIR).select(
        F.col("user_id").alias("group"),
        F.col("parent_asin").alias("member"),
        (F.col("rating") / F.col("norm")).alias("weight"),
    )
    pairs = symmetrize_pairs(
        repeated_cooccurrences(materialize(normalized, "unit-ratings"))
    )
    nearest = top_per_group(
        pairs, ["member"], [score_sort_key("product").desc(), "partner"], count
    )
    return nearest.select("member", "rank", "partner", "shared", "product").toDF(
        "parent_asin", "rank", "neighbor_id", "shared_users", "similarity"
    )


def recommend_neighbors(
    ratings: DataFrame,
    neighbors: DataFrame,
    count: int = DEFAULT_LIST_LENGTH,
    min_reviews: int = MIN_ACTIVE_REVIEWS,
) -> DataFrame:
    """Recommend the unrated products most similar to those each active user rated positively.

    ``because_of`` is the rated product that contributes most to the score.
    """
    activity = ratings.groupBy("user_id").agg(F.sum("review_count").alias("reviews"))
    neighbor_lists = neighbors.groupBy("parent_asin").agg(
        F.collect_list(F.struct("neighbor_id", "similarity")).alias("neighbors")
    )
    dimensions = {
        "user_id": activity.where(F.col("reviews") >= min_reviews),
        "parent_asin": materialize(neighbor_lists, "neighbor-lists"),
    }
    top_contributor = F.min(F.struct(-score_sort_key("similarity"), "parent_asin"))[
        "parent_asin"
    ]
    rated = ratings.select("user_id", F.col("parent_asin").alias("product_id"))
    candidates = (
        lookup(ratings.where(is_positive()), dimensions, row_key=PAIR)
        .select(*PAIR, F.inline("neighbors").alias("product_id", "similarity"))
        .groupBy("user_id", "product_id")
        .agg(F.sum("similarity").alias("score"), top_contributor.alias("because_of"))
        .join(rated, ["user_id", "product_id"], "left_anti")
    )
    ranked = top_per_group(
        candidates, ["user_id"], [score_sort_key("score").desc(), "product_id"], count
    )
    return ranked.select("user_id", "rank", "product_id", "score", "because_of")


def find_neighbors_by_factors(model: FactorModel, count: int = NEIGHBORS) -> DataFrame:
    """Return nearest neighbor ids and cosine similarities for products with a non-zero vector."""
    products = (
        model.products.withColumn("length", norm("factors"))
        .where("length > 0")
        .withColumn("direction", F.transform("factors", lambda x: x / F.col("length")))
    )
    # Products rated only by the same user have parallel vectors, so their similarities tie.
    # Ties are broken by smallest id, so the remaining ids can be pruned from the search.
    quantization_step = COSINE_RESOLUTION / math.sqrt(model.settings.rank)
    quantized = products.withColumn(
        "tie", F.transform("direction", lambda x: F.rint(x / quantization_step))
    )
    candidates = top_per_group(quantized, ["tie"], ["parent_asin"], count + 1)
    matches = top_k_matches(
        products.select("parent_asin", "direction"),
        materialize(candidates.select("parent_asin", "direction"), "directions"),
        excluded=products.select("parent_asin", "parent_asin"),
        k=count,
    )
    cosines = F.transform("matches.score", lambda score: F.least(score, F.lit(1.0)))
    return model.products.join(
        matches.toDF("parent_asin", "matches"), "parent_asin"
    ).select(
        "parent_asin",
        "factors",
        F.col("matches.id").alias("neighbor_ids"),
        cosines.alias("similarities"),
    )


def find_similar_users(
    reviews: DataFrame, min_jaccard: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find pairs of similar users by Jaccard similarity of their reviewed products."""
    reviewed = materialize(reviews.select(*PAIR).distinct(), "reviewed")
    pairs = similar_sets(reviewed, min_jaccard, min_products)
    return pairs.toDF("user_a", "user_b", "shared_products", "jaccard")
