"""Streaming recommender jobs: serve requests and update factors from new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.analytics.serving import build_responses
from starblend.functions.numeric import is_finite
from starblend.models.factorization import FactorModel
from starblend.models.matrix import (
    ENTITY,
    PAIR,
    PRODUCT,
    USER,
    to_entity_rows,
    select_entity_kind,
    review_counts,
)
from starblend.operators.joins import FactTable, prefilter_by_keys_or_bitmap
from starblend.operators.least_squares import sum_normal_equations, solve_nnls
from starblend.plans.run import Run
from starblend.sources.inputs import is_complete
from starblend.sources.scratch import IterationState
from starblend.sources.tables import KeyedTable, StoredTable
from starblend.streaming.job import StreamJob


def serving_job(requests: DataFrame, serving_lists: DataFrame, path: str) -> StreamJob:
    """Append one response per request from precomputed ``serving_lists``, deduplicating retries."""
    table = StoredTable(requests.sparkSession, path)
    unique_requests = requests.dropDuplicates(["request_id"])

    def serve_batch(batch: DataFrame) -> DataFrame:
        return build_responses(
            batch, prefilter_by_keys_or_bitmap(serving_lists, batch, "user_id")
        )

    return StreamJob(unique_requests, table, serve_batch)


def factor_updates_job(feed: DataFrame, run: Run, path: str) -> StreamJob:
    """Incrementally update a trained run's factors from a stream of reviews.

    The table stores the factor vector and normal equations of each user and product. Each
    micro-batch adds its ratings to the affected users' equations and solves them, then does the
    same for products. Historical ratings are never reread, so even for a popular product the cost
    depends only on new ratings. Past contributions still use the counterpart vectors from when
    they were added, so periodic full retraining is required.
    """
    spark = feed.sparkSession
    settings = run.model.settings
    table = KeyedTable(spark, path, ENTITY)
    if not table.exists():
        table.replace(_initial_factor_state(run))
    cold_start_factors = run.model.typical_product()
    iteration_state = IterationState(spark, "touched-factors")

    def update_factors(batch: DataFrame) -> DataFrame:
        state = iteration_state.store(table.read_keys(review_counts(batch)))
        ratings = FactTable(batch)

        def solve_factors(kind: str, new_equations: DataFrame) -> DataFrame:
            existing = state.where(F.col("kind") == kind).drop("factors")
            summed = sum_normal_equations(
                existing.unionByName(to_entity_rows(new_equations, kind)),
                ENTITY,
                settings.rank,
            )
            return summed.withColumn("factors", solve_nnls(settings.reg_param))

        model = FactorModel.from_table(state, settings)
        users = iteration_state.store(
            solve_factors(USER, model.equations(USER, ratings, cold_start_factors))
        )
        model = model.with_vectors(
            USER, select_entity_kind(users, USER, factors="factors")
        )
        return users.unionByName(
            solve_factors(PRODUCT, model.equations(PRODUCT, ratings))
        )

    scored = run.score_new(feed.where(is_complete() & is_finite(F.col("rating"))))
    return StreamJob(
        scored.select("review_id", *PAIR, "enhanced_rating"), table, update_factors
    )


def _initial_factor_state(run: Run) -> DataFrame:
    """Return the run's factors joined with the normal equations of its training ratings."""
    model = run.model
    training_ratings = FactTable(run.training_ratings)
    # The equations are already partitioned by the join key, so the join does not shuffle them.
    users, products = (
        to_entity_rows(
            model.equations(kind, training_ratings).join(model.vectors(kind), join_key),
            kind,
        )
        for kind, join_key in zip((USER, PRODUCT), PAIR)
    )
    return users.unionByName(products)
