"""Similarity and nearest-neighbor queries for products and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starblend.analytics import similarity
from starblend.plans.run import Run
from starblend.queries.sql_parts import COMPLETE_CTE
from starblend.sources.inputs import Inputs

_NEIGHBORS_CTE = f"""{COMPLETE_CTE}, rated AS (
    SELECT user_id, parent_asin, avg(rating) AS rating FROM complete GROUP BY 1, 2
), normed AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY parent_asin)) AS norm
    FROM rated QUALIFY norm > 0 AND isfinite(norm)
), cosines AS (
    SELECT a.parent_asin, b.parent_asin AS neighbor_id, count(*) AS shared_users,
           sum(a.rating * b.rating) / (min(a.norm) * min(b.norm)) AS similarity
    FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin
    GROUP BY 1, 2 HAVING count(*) >= 2
), neighbors AS (
    SELECT *, row_number() OVER (
        PARTITION BY parent_asin ORDER BY round(similarity, 9) DESC, neighbor_id)::INT AS rank
    FROM cosines QUALIFY rank <= 10)"""


def similar_products_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 10 nearest neighbors by cosine similarity of user ratings."""
    ratings = similarity.mean_ratings(Inputs(spark, data_dir).reviews())
    return similarity.neighbors_by_ratings(ratings)


RATING_NEIGHBORS_SQL = f"""
WITH {_NEIGHBORS_CTE}
SELECT parent_asin, rank, neighbor_id, shared_users, similarity FROM neighbors
"""


def neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products similar to those a user rated highly, with the source product for each."""
    ratings = similarity.mean_ratings(Inputs(spark, data_dir).reviews())
    return similarity.recommend_neighbors(
        ratings, similarity.neighbors_by_ratings(ratings)
    )


NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {_NEIGHBORS_CTE}, candidates AS (
    SELECT user_id, neighbor_id AS product_id, sum(similarity) AS score,
           first(parent_asin ORDER BY round(similarity, 9) DESC, parent_asin) AS because_of
    FROM rated JOIN neighbors USING (parent_asin)
    WHERE rating >= 4 AND user_id IN (SELECT user_id FROM complete GROUP BY 1 HAVING count(*) >= 3)
    GROUP BY 1, 2
), seen AS (SELECT user_id, parent_asin AS product_id FROM rated)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id)::INT
           AS rank,
       product_id, score, because_of
FROM candidates ANTI JOIN seen USING (user_id, product_id) QUALIFY rank <= 5
"""


def similar_products_by_factors(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Find each product's 10 nearest neighbors by latent factors, even with no users in common."""
    return similarity.find_neighbors_by_factors(Run(spark, data_dir, run_dir).model)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar users, or linked accounts, by Jaccard similarity of their reviewed products.

    Candidate pairs are pruned before comparison, without introducing false negatives.
    """
    return similarity.find_similar_users(Inputs(spark, data_dir).reviews())


SIMILAR_USERS_SQL = f"""
WITH {COMPLETE_CTE}, sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, parent_asin FROM complete) QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
       count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.parent_asin = b.parent_asin AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING jaccard >= 0.5
"""
