"""The user-product rating matrix and its structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starblend.analytics import graph, overview
from starblend.models.biases import fit_biases
from starblend.models.matrix import id_mappings
from starblend.plans.run import Run
from starblend.queries.sql_parts import COMPLETE_CTE, ENTITIES_CTE
from starblend.reporting import log_metrics
from starblend.sources.inputs import Inputs
from starblend.sources.scratch import Scratch, materialize, stores_only_result


def dense_id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user and product IDs to the contiguous zero-based indices matrix factorization needs."""
    return id_mappings(Inputs(spark, data_dir).reviews())


ID_MAPPINGS_SQL = f"""
WITH {COMPLETE_CTE}, {ENTITIES_CTE}
SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY id) - 1)::INT AS dense_index
FROM entities
"""


def build_rating_matrix(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Build the rating matrix by blending each rating with its review's sentiment score."""
    run = Run(spark, data_dir, run_dir)
    log_metrics("rating matrix", **run.matrix_size.asDict())
    return run.ratings.drop("split")


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and sparsity of the rating matrix."""
    return overview.compute_matrix_stats(Inputs(spark, data_dir).reviews())


MATRIX_STATS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
       count(DISTINCT parent_asin) AS num_products,
       count(DISTINCT (user_id, parent_asin)) AS rated_pairs, num_users * num_products AS cells,
       rated_pairs / nullif(cells, 0) AS density, 1 - density AS sparsity
FROM complete
"""


def filter_sparse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out users, then products, with fewer than three ratings, in one pass each."""
    with Scratch(spark) as scratch:
        ratings = scratch.store(
            Inputs(spark, data_dir).reviews().drop("text"), "ratings"
        )
        filtered = materialize(graph.filter_by_min_ratings(ratings), "frequent-ratings")
        log_metrics(
            "sparse filter",
            ratings_before=ratings.count(),
            ratings_after=filtered.count(),
        )
    return filtered


FREQUENT_RATINGS_SQL = f"""
WITH {COMPLETE_CTE}, of_frequent_users AS (
    SELECT * FROM complete QUALIFY count(*) OVER (PARTITION BY user_id) >= 3)
SELECT review_id, user_id, parent_asin, rating
FROM of_frequent_users QUALIFY count(*) OVER (PARTITION BY parent_asin) >= 3
"""


@stores_only_result
def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core: iteratively drop users and products with fewer than three ratings."""
    return graph.compute_k_core(Inputs(spark, data_dir).ratings())


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components, which share no collaborative filtering signal."""
    return graph.rating_components(Inputs(spark, data_dir).reviews())


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model that separates user rating bias from product bias."""
    return fit_biases(Inputs(spark, data_dir).reviews())
