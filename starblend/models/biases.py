"""User and product biases from the ridge regression ``rating = mean + user bias + product bias``.

User biases have a closed form given the product biases, so the problem reduces to a positive
definite system in the product biases. It is solved with preconditioned conjugate gradient (CG),
storing each vector as a DataFrame column. Plain alternating updates would need thousands of passes
when a single user-product pair has many ratings, whereas CG convergence is barely affected. The
solver uses the Chronopoulos and Gear (1989) recurrence, which needs one reduction per iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.models.matrix import PAIR, PRODUCT, USER, to_entity_rows, group_by_entity
from starblend.operators.joins import FactTable, CachedFactTable, lookup
from starblend.reporting import logger, log_metrics
from starblend.sources.scratch import IterationState, materialize, stores_only_result

MAX_ITERATIONS = 1000


@stores_only_result
def fit_biases(
    reviews: DataFrame, penalty: float = 10.0, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``review_count`` and ``adjusted_rating`` (global mean + bias) per user and product.

    The biases minimise squared error with L2 regularisation weighted by ``penalty``, and each is
    within ``tolerance`` of the exact solution. If any rating is infinite, all biases are NaN.
    """
    if not penalty > 0:
        raise ValueError(f"penalty must be positive, got {penalty!r}")
    pair_stats = reviews.groupBy(*PAIR).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    pair_stats = materialize(pair_stats, "cells")
    global_mean = pair_stats.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    if not math.isfinite(global_mean):
        logger.warning("biases are undefined, because a rating is infinite")
        counts = group_by_entity(pair_stats).agg(F.sum("n").alias("review_count"))
        return counts.withColumn("adjusted_rating", F.lit(math.nan))

    deviation = F.col("total") - F.col("n") * global_mean
    user_stats = pair_stats.groupBy("user_id").agg(
        (F.sum("n") + penalty).alias("user_scale"),
        F.sum(deviation).alias("user_excess"),
    )
    joined = lookup(pair_stats, {"user_id": user_stats}, row_key=PAIR).withColumn(
        "excess", deviation
    )
    interactions = materialize(joined.drop("total"), "bias-links")

    with CachedFactTable(interactions, PAIR) as cached_interactions:
        products = _solve_product_biases(cached_interactions, penalty, tolerance)
    user_bias = F.sum(F.col("excess") - F.col("n") * F.col("bias")) / (
        F.sum("n") + penalty
    )
    users = (
        lookup(
            interactions,
            {"parent_asin": products.select("parent_asin", "bias")},
            row_key=PAIR,
        )
        .groupBy("user_id")
        .agg(F.sum("n").alias("review_count"), user_bias.alias("bias"))
    )
    biases = to_entity_rows(users, USER).unionByName(to_entity_rows(products, PRODUCT))
    return biases.withColumn("adjusted_rating", global_mean + F.col("bias")).drop(
        "bias"
    )


def _solve_product_biases(
    interactions: FactTable, penalty: float, tolerance: float
) -> DataFrame:
    """Run preconditioned CG and return each product's ``review_count`` and ``bias``."""
    state_store = IterationState(interactions.rows.sparkSession, "product-biases")
    weight = F.col("n") / F.col("user_scale")
    state = state_store.store(
        interactions.rows.groupBy("parent_asin")
        .agg(
            F.sum("n").alias("review_count"),
            (F.sum(F.col("n") * (1 - weight)) + penalty).alias("diagonal"),
            ((F.sum(weight) + 1) * penalty).alias("row_sum"),
            F.sum(F.col("excess") - weight * F.col("user_excess")).alias("residual"),
        )
        .withColumns(
            {name: F.lit(0.0) for name in ("bias", "direction", "direction_image")}
        )
    )

    residual = F.col("residual")
    preconditioned = residual / F.col("diagonal")
    alpha, previous_gamma = 1.0, math.inf
    for iteration in range(MAX_ITERATIONS):
        state = state_store.store(
            _with_matvec_product(state, preconditioned, interactions, penalty)
        )
        # The system is diagonally dominant, so max(|residual| / row_sum) bounds each bias's error.
        error_bound, gamma, delta = state.agg(
            F.max(F.abs(residual) / F.col("row_sum")),
            F.sum(residual * preconditioned),
            F.sum(F.col("image") * preconditioned),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            log_metrics("bias fit", iterations=iteration, error_bound=error_bound)
            return state.select("parent_asin", "review_count", "bias")

        beta = gamma / previous_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        previous_gamma = gamma
        direction = preconditioned + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "bias": F.col("bias") + alpha * direction,
                "residual": residual - alpha * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        )
    raise RuntimeError(
        f"biases are not within {tolerance} after {MAX_ITERATIONS} iterations"
    )


def _with_matvec_product(
    state: DataFrame, vector: Column, interactions: FactTable, penalty: float
) -> DataFrame:
    """Set ``image`` to the system matrix times ``vector``, aggregating by user, then by product."""
    product_values = state.select("parent_asin", vector.alias("value"))
    user_sums = (
        interactions.lookup({"parent_asin": product_values})
        .groupBy("user_id")
        .agg(F.sum(F.col("n") * F.col("value") / F.col("user_scale")).alias("absorbed"))
    )
    product_sums = (
        interactions.lookup({"user_id": user_sums})
        .groupBy("parent_asin")
        .agg(F.sum(F.col("n") * F.col("absorbed")).alias("returned"))
    )
    matvec = (F.col("review_count") + penalty) * vector - F.col("returned")
    return (
        state.join(product_sums, "parent_asin")
        .withColumn("image", matvec)
        .drop("returned")
    )
