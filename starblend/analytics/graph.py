"""The rating matrix as a graph of users and products: its dense part and its islands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.models.matrix import (
    ENTITY,
    ID_COLUMNS,
    PAIR,
    PRODUCT,
    USER,
    to_entity_rows,
    select_entity_kind,
    review_counts,
)
from starblend.operators.components import connected_components
from starblend.operators.joins import lookup
from starblend.settings import require_count
from starblend.sources.scratch import IterationState, materialize, stores_only_result

MIN_RATINGS = 3
# Typical data converges in fewer passes than this, so it avoids the cost of the chain search.
_PASSES_PER_CHAIN_SEARCH = 6


def filter_by_min_ratings(
    ratings: DataFrame,
    min_per_user: int = MIN_RATINGS,
    min_per_product: int = MIN_RATINGS,
) -> DataFrame:
    """Drop users with too few ratings, then products with too few remaining ratings."""
    require_count("min_per_user", min_per_user)
    require_count("min_per_product", min_per_product)
    filtered = ratings
    for key, min_count in zip(PAIR, (min_per_user, min_per_product)):
        # Materialize the sparse ids so their size is known; a small set avoids shuffling ratings.
        sparse_ids = (
            filtered.groupBy(key).count().where(F.col("count") < min_count).select(key)
        )
        filtered = lookup(
            filtered, {key: materialize(sparse_ids, "sparse-ids")}, "left_anti"
        )
    return filtered.select(*ratings.columns)


def compute_k_core(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return the largest subset where every user and product has at least ``min_ratings`` rows."""
    state = IterationState(ratings.sparkSession, "rating-core")
    row_count, passes = None, 0
    while True:
        ratings = state.store(filter_by_min_ratings(ratings, min_ratings, min_ratings))
        previous_count = row_count
        row_count = ratings.count()
        if row_count in (0, previous_count):
            return ratings
        passes += 1
        if passes % _PASSES_PER_CHAIN_SEARCH == 0:
            ratings = state.store(_prune_chains(ratings, min_ratings))


def _prune_chains(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Prune entire chains that regular filtering would shorten by only one edge per pass.

    An edge is critical if removing it leaves both endpoints below ``min_ratings``. Removing a node
    cascades to every node reachable from it through critical edges.
    """

    def node_id(kind: Column, key: str) -> Column:
        return F.concat_ws(":", kind, key)

    counts = review_counts(ratings).withColumn("node", node_id(F.col("kind"), "id"))
    counts = materialize(counts, "rating-counts")
    degrees = {
        "user_id": select_entity_kind(counts, USER, of_user="review_count"),
        "parent_asin": select_entity_kind(counts, PRODUCT, of_product="review_count"),
    }
    critical_edges = (
        lookup(ratings.groupBy(*PAIR).count(), degrees, row_key=PAIR, costly=True)
        .where(F.greatest("of_user", "of_product") - F.col("count") < min_ratings)
        .select(*(node_id(F.lit(kind), column) for kind, column in ID_COLUMNS.items()))
    )
    chain_nodes = counts.join(connected_components(critical_edges), "node")
    pruned_roots = (
        chain_nodes.where(F.col("review_count") < min_ratings).select("root").distinct()
    )
    pruned_nodes = materialize(
        lookup(chain_nodes, {"root": pruned_roots}, row_key=["node"]), "doomed"
    )
    pruned_ids = {
        column: select_entity_kind(pruned_nodes, kind)
        for kind, column in ID_COLUMNS.items()
    }
    return lookup(ratings, pruned_ids, "left_anti").select(*ratings.columns)


@stores_only_result
def rating_components(reviews: DataFrame) -> DataFrame:
    """Assign each user and product to a connected component, labeled by its smallest user id."""
    pairs = materialize(reviews.select(*PAIR).distinct(), "links")
    # Connect each user's products to one anchor product, reducing the graph to product nodes only.
    anchors = pairs.groupBy("user_id").agg(F.min("parent_asin").alias("node"))
    edges = lookup(pairs, {"user_id": anchors}, row_key=PAIR).select(
        "parent_asin", "node"
    )
    products = pairs.select(
        "parent_asin", F.col("parent_asin").alias("node")
    ).distinct()
    nodes = to_entity_rows(anchors, USER).unionByName(to_entity_rows(products, PRODUCT))
    with_roots = lookup(
        nodes, {"node": connected_components(edges)}, "left", row_key=ENTITY
    )
    members = materialize(
        with_roots.select(*ENTITY, F.coalesce("root", "node").alias("root")), "roots"
    )

    is_user = F.col("kind") == USER
    components = members.groupBy("root").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component"),
        F.count_if(is_user).alias("component_users"),
        F.count_if(~is_user).alias("component_products"),
    )
    return lookup(members, {"root": components}, row_key=ENTITY).drop("root")
